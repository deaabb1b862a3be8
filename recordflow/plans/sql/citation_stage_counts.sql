WITH y AS (
  SELECT item['title'].S AS t FROM citation_items WHERE item['publishedYear'].N = '2020'
),
w AS (SELECT unnest(CASE WHEN t <> '' AND rtrim(t, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(t, ' '), ' ') END) AS word FROM y)
SELECT 'rows_read' AS stage, count(*) AS n FROM citation_records
UNION ALL SELECT 'rows_kept', count(*) FROM citation_records WHERE title IS NOT NULL
UNION ALL SELECT 'years_rejected', count(*) FROM citation_records
  WHERE title IS NOT NULL AND published_year IS NOT NULL AND (CASE WHEN regexp_full_match(published_year, '[+-]?[0-9]+') THEN TRY_CAST(published_year AS INTEGER) END) IS NULL
UNION ALL SELECT 'items_read', count(*) FROM citation_items
UNION ALL SELECT 'items_of_year', count(*) FROM y
UNION ALL SELECT 'tokens', count(*) FROM w
UNION ALL SELECT 'distinct_words', count(DISTINCT word) FROM w
