SELECT author, count(DISTINCT citation_code) AS n_items FROM (
  SELECT citation_code, unnest(list_distinct(list_filter(list_transform(string_split(item['authors'].S, ';'), lambda x: regexp_replace(x, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda x: x <> '' AND x <> 'et al.'))) AS author FROM citation_items
) a GROUP BY author
