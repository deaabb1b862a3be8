SELECT CASE GROUPING(journal, year) WHEN 0 THEN 'journal_year' WHEN 1 THEN 'journal' ELSE 'all' END AS level,
       journal, year, count(*) AS n
FROM (SELECT item['journal'].S AS journal, CASE WHEN regexp_full_match(item['publishedYear'].N, '[+-]?[0-9]+') THEN TRY_CAST(item['publishedYear'].N AS INTEGER) END AS year FROM citation_items) s
GROUP BY ROLLUP (journal, year)
