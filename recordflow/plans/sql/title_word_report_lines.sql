SELECT 'Word: ' || word || ' - Count: ' || CAST(n AS VARCHAR) AS line FROM (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(CASE WHEN t <> '' AND rtrim(t, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(t, ' '), ' ') END) AS word
    FROM (SELECT item['title'].S AS t FROM citation_items WHERE item['publishedYear'].N = '2020') s
  ) w GROUP BY word
) c
