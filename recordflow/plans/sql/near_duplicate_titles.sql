WITH s AS (
  SELECT citation_code, list_distinct(list_filter(list_transform(regexp_split_to_array(lower(item['title'].S), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: regexp_replace(x, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')), lambda x: x <> '')) AS w FROM citation_items
),
n AS (SELECT * FROM s WHERE len(w) > 0)
SELECT a.citation_code AS code_a, b.citation_code AS code_b,
       len(list_intersect(a.w, b.w))::DOUBLE / (len(a.w) + len(b.w) - len(list_intersect(a.w, b.w)))::DOUBLE AS jaccard
FROM n a JOIN n b ON a.citation_code < b.citation_code
WHERE 5 * len(list_intersect(a.w, b.w)) >= 4 * (len(a.w) + len(b.w) - len(list_intersect(a.w, b.w)))
