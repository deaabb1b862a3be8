WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY accession_no ORDER BY ingested_at DESC, accession_no DESC NULLS LAST, title DESC NULLS LAST, authors DESC NULLS LAST, abstract DESC NULLS LAST, published_year DESC NULLS LAST, journal DESC NULLS LAST, study DESC NULLS LAST, tags DESC NULLS LAST, language DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM citation_records) r
  WHERE rn = 1
)
SELECT accession_no, title, authors, abstract, published_year, journal, study, tags, language, source_file, ingested_at FROM latest
