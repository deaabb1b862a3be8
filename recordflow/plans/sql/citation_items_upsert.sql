WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY accession_no ORDER BY ingested_at DESC, accession_no DESC NULLS LAST, title DESC NULLS LAST, authors DESC NULLS LAST, abstract DESC NULLS LAST, published_year DESC NULLS LAST, journal DESC NULLS LAST, study DESC NULLS LAST, tags DESC NULLS LAST, language DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM citation_records) r
  WHERE rn = 1
)
SELECT accession_no AS citation_code,
       map_from_entries(list_filter([{'key': 'citationCode', 'value': CASE WHEN accession_no IS NOT NULL THEN {'S': accession_no, 'N': NULL::VARCHAR} END}, {'key': 'title', 'value': CASE WHEN title IS NOT NULL THEN {'S': title, 'N': NULL::VARCHAR} END}, {'key': 'authors', 'value': CASE WHEN authors IS NOT NULL THEN {'S': authors, 'N': NULL::VARCHAR} END}, {'key': 'abstract', 'value': CASE WHEN abstract IS NOT NULL THEN {'S': abstract, 'N': NULL::VARCHAR} END}, {'key': 'publishedYear', 'value': CASE WHEN (CASE WHEN regexp_full_match(published_year, '[+-]?[0-9]+') THEN TRY_CAST(published_year AS INTEGER) END) IS NOT NULL THEN {'S': NULL::VARCHAR, 'N': CAST(CASE WHEN regexp_full_match(published_year, '[+-]?[0-9]+') THEN TRY_CAST(published_year AS INTEGER) END AS VARCHAR)} END}, {'key': 'journal', 'value': CASE WHEN journal IS NOT NULL THEN {'S': journal, 'N': NULL::VARCHAR} END}, {'key': 'study', 'value': CASE WHEN study IS NOT NULL THEN {'S': study, 'N': NULL::VARCHAR} END}, {'key': 'tags', 'value': CASE WHEN tags IS NOT NULL THEN {'S': tags, 'N': NULL::VARCHAR} END}], lambda e: e.value IS NOT NULL)) AS item
FROM latest WHERE title IS NOT NULL
