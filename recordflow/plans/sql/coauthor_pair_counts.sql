WITH a AS (SELECT list_sort(list_distinct(list_filter(list_transform(string_split(item['authors'].S, ';'), lambda x: regexp_replace(x, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda x: x <> '' AND x <> 'et al.'))) AS l FROM citation_items),
i AS (SELECT l, unnest(generate_series(1, len(l))) AS i FROM a WHERE len(l) >= 2),
p AS (SELECT l[i] AS author_a, unnest(l[i + 1:]) AS author_b FROM i)
SELECT author_a, author_b, count(*) AS n_items FROM p WHERE author_b IS NOT NULL GROUP BY 1, 2
