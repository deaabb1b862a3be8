WITH d AS (SELECT DISTINCT * FROM citation_records),
c AS (
  SELECT accession_no, ingested_at, row_number() OVER w AS rn,
         list_filter([CASE WHEN title IS DISTINCT FROM lag(title) OVER w THEN 'title' END, CASE WHEN authors IS DISTINCT FROM lag(authors) OVER w THEN 'authors' END, CASE WHEN abstract IS DISTINCT FROM lag(abstract) OVER w THEN 'abstract' END, CASE WHEN published_year IS DISTINCT FROM lag(published_year) OVER w THEN 'published_year' END, CASE WHEN journal IS DISTINCT FROM lag(journal) OVER w THEN 'journal' END, CASE WHEN study IS DISTINCT FROM lag(study) OVER w THEN 'study' END, CASE WHEN tags IS DISTINCT FROM lag(tags) OVER w THEN 'tags' END, CASE WHEN language IS DISTINCT FROM lag(language) OVER w THEN 'language' END], lambda x: x IS NOT NULL) AS changed
  FROM d
  WINDOW w AS (PARTITION BY accession_no ORDER BY ingested_at, accession_no NULLS FIRST, title NULLS FIRST, authors NULLS FIRST, abstract NULLS FIRST, published_year NULLS FIRST, journal NULLS FIRST, study NULLS FIRST, tags NULLS FIRST, language NULLS FIRST, source_file NULLS FIRST)
)
SELECT accession_no, ingested_at, changed FROM c WHERE rn > 1 AND len(changed) > 0
