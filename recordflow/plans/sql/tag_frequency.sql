SELECT tag, count(DISTINCT citation_code) AS n_items FROM (
  SELECT citation_code,
         unnest(list_filter(list_transform(regexp_split_to_array(item['tags'].S, '[,;]'), lambda x: regexp_replace(x, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda x: x <> '')) AS tag
  FROM citation_items
) t GROUP BY tag
