WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY accession_no ORDER BY ingested_at DESC, accession_no DESC NULLS LAST, title DESC NULLS LAST, authors DESC NULLS LAST, abstract DESC NULLS LAST, published_year DESC NULLS LAST, journal DESC NULLS LAST, study DESC NULLS LAST, tags DESC NULLS LAST, language DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM citation_records) r
  WHERE rn = 1
),
n AS (SELECT accession_no, trim(regexp_replace(lower(title), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS norm_title FROM latest)
SELECT norm_title, count(*) AS n_accessions, list_sort(list(accession_no)) AS accessions
FROM n WHERE norm_title IS NOT NULL AND norm_title <> '' GROUP BY norm_title HAVING count(*) >= 2
