SELECT journal, rank, word, n FROM (
  SELECT journal, word, n, CAST(row_number() OVER (PARTITION BY journal ORDER BY n DESC, word) AS INTEGER) AS rank
  FROM (
    SELECT journal, word, count(*) AS n FROM (
      SELECT item['journal'].S AS journal, unnest(list_filter(list_transform(regexp_split_to_array(lower(item['title'].S), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: regexp_replace(x, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')), lambda x: x <> '')) AS word FROM citation_items
    ) w WHERE journal IS NOT NULL GROUP BY journal, word
  ) c
) r WHERE rank <= 5
