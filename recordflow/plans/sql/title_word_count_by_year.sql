SELECT year, word, count(*) AS n FROM (
  SELECT y AS year, unnest(CASE WHEN t <> '' AND rtrim(t, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(t, ' '), ' ') END) AS word
  FROM (SELECT item['publishedYear'].N AS y, item['title'].S AS t FROM citation_items) s
  WHERE y IS NOT NULL
) w GROUP BY year, word
