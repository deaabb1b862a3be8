WITH t AS (
  SELECT citation_code, list_filter(list_transform(regexp_split_to_array(lower(item['title'].S), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: regexp_replace(x, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')), lambda x: x <> '') AS w FROM citation_items
),
d AS (SELECT count(*) AS n_docs FROM t WHERE len(w) > 0),
per_item AS (
  SELECT citation_code, word, count(*) AS c, any_value(m) AS m FROM (
    SELECT citation_code, len(w) AS m, unnest(w) AS word FROM t WHERE len(w) > 0
  ) x GROUP BY citation_code, word
),
df AS (SELECT word, count(*) AS df FROM per_item GROUP BY word),
scored AS (
  SELECT citation_code, word, (c::DOUBLE / m::DOUBLE) * ln((SELECT n_docs FROM d)::DOUBLE / df::DOUBLE) AS score
  FROM per_item JOIN df USING (word)
)
SELECT citation_code, rank, word, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY citation_code ORDER BY score DESC, word) AS INTEGER) AS rank FROM scored
) r WHERE rank <= 3
