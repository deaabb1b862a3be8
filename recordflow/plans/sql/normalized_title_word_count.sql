SELECT word, count(*) AS n FROM (
  SELECT unnest(list_filter(list_transform(regexp_split_to_array(lower(item['title'].S), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: regexp_replace(x, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')), lambda x: x <> '')) AS word
  FROM citation_items WHERE item['publishedYear'].N = '2020'
) w GROUP BY word
