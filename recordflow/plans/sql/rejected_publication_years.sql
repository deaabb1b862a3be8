SELECT published_year AS value, count(*) AS n FROM citation_records
WHERE title IS NOT NULL AND published_year IS NOT NULL AND (CASE WHEN regexp_full_match(published_year, '[+-]?[0-9]+') THEN TRY_CAST(published_year AS INTEGER) END) IS NULL
GROUP BY published_year
