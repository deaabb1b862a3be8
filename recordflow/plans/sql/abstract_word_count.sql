SELECT word, count(*) AS n FROM (
  SELECT unnest(CASE WHEN t <> '' AND rtrim(t, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(t, ' '), ' ') END) AS word FROM (SELECT item['abstract'].S AS t FROM citation_items) s
) w GROUP BY word
