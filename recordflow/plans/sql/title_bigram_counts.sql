WITH t AS (
  SELECT list_filter(list_transform(regexp_split_to_array(lower(item['title'].S), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: regexp_replace(x, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')), lambda x: x <> '') AS w FROM citation_items WHERE item['publishedYear'].N = '2020'
),
p AS (SELECT w, unnest(generate_series(1, len(w) - 1)) AS i FROM t WHERE len(w) >= 2)
SELECT w[i] AS first, w[i + 1] AS second, count(*) AS n FROM p GROUP BY 1, 2
