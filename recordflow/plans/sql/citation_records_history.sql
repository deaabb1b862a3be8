WITH versions AS (
  SELECT * FROM citation_records
  QUALIFY row_number() OVER (PARTITION BY accession_no, ingested_at ORDER BY title DESC NULLS LAST, authors DESC NULLS LAST, abstract DESC NULLS LAST, published_year DESC NULLS LAST, journal DESC NULLS LAST, study DESC NULLS LAST, tags DESC NULLS LAST, language DESC NULLS LAST, source_file DESC NULLS LAST) = 1
),
compared AS (
  SELECT *, row(title, authors, abstract, published_year, journal, study, tags, language) AS content, lag(row(title, authors, abstract, published_year, journal, study, tags, language)) OVER history AS before, row_number() OVER history AS n
  FROM versions WINDOW history AS (PARTITION BY accession_no ORDER BY ingested_at)
)
SELECT accession_no, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY accession_no ORDER BY ingested_at) AS valid_to,
  title, authors, abstract, published_year, journal, study, tags, language
FROM compared WHERE n = 1 OR content IS DISTINCT FROM before
