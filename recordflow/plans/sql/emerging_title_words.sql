WITH w AS (
  SELECT item['publishedYear'].N AS y, unnest(list_filter(list_transform(regexp_split_to_array(lower(item['title'].S), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: regexp_replace(x, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')), lambda x: x <> '')) AS word
  FROM citation_items WHERE item['publishedYear'].N IN ('2020', '2019')
)
SELECT word, count(*) FILTER (WHERE y = '2019') AS n_prev, count(*) FILTER (WHERE y = '2020') AS n_cur,
       (count(*) FILTER (WHERE y = '2020') + 1)::DOUBLE / (count(*) FILTER (WHERE y = '2019') + 1)::DOUBLE AS growth
FROM w GROUP BY word HAVING count(*) FILTER (WHERE y = '2020') >= 5
