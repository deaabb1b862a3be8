SELECT CASE WHEN published_year IS NULL THEN 'null' WHEN y IS NULL THEN 'rejected' ELSE 'ok' END AS status,
       y AS year, count(*) AS n
FROM (SELECT published_year, CASE WHEN regexp_full_match(published_year, '[+-]?[0-9]+') THEN TRY_CAST(published_year AS INTEGER) END AS y FROM citation_records) s
GROUP BY 1, 2
