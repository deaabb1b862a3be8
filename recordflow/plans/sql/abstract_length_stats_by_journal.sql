SELECT journal, count(*) AS n_items, count(w) AS n_with_abstract, avg(w) AS avg_words,
       CAST(max(w) AS INTEGER) AS max_words
FROM (
  SELECT item['journal'].S AS journal,
         CASE WHEN item['abstract'].S IS NOT NULL
              THEN len(regexp_extract_all(item['abstract'].S, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) END AS w
  FROM citation_items
) s GROUP BY journal
