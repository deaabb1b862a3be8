  SELECT 'title' AS column, count(*) AS n_rows, count(*) FILTER (WHERE title IS NULL) AS n_null,
         count(*) FILTER (WHERE title = '') AS n_empty,
         count(*) FILTER (WHERE title <> '' AND regexp_full_match(title, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS n_blank,
         count(*) FILTER (WHERE title <> '' AND NOT regexp_full_match(title, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')
                          AND regexp_matches(title, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded,
         count(*) FILTER (WHERE regexp_matches(title, '[^\x00-\x7F]')) AS n_non_ascii,
         count(DISTINCT title) AS n_distinct
  FROM citation_records
UNION ALL
  SELECT 'authors' AS column, count(*) AS n_rows, count(*) FILTER (WHERE authors IS NULL) AS n_null,
         count(*) FILTER (WHERE authors = '') AS n_empty,
         count(*) FILTER (WHERE authors <> '' AND regexp_full_match(authors, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS n_blank,
         count(*) FILTER (WHERE authors <> '' AND NOT regexp_full_match(authors, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')
                          AND regexp_matches(authors, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded,
         count(*) FILTER (WHERE regexp_matches(authors, '[^\x00-\x7F]')) AS n_non_ascii,
         count(DISTINCT authors) AS n_distinct
  FROM citation_records
UNION ALL
  SELECT 'abstract' AS column, count(*) AS n_rows, count(*) FILTER (WHERE abstract IS NULL) AS n_null,
         count(*) FILTER (WHERE abstract = '') AS n_empty,
         count(*) FILTER (WHERE abstract <> '' AND regexp_full_match(abstract, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS n_blank,
         count(*) FILTER (WHERE abstract <> '' AND NOT regexp_full_match(abstract, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')
                          AND regexp_matches(abstract, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded,
         count(*) FILTER (WHERE regexp_matches(abstract, '[^\x00-\x7F]')) AS n_non_ascii,
         count(DISTINCT abstract) AS n_distinct
  FROM citation_records
UNION ALL
  SELECT 'published_year' AS column, count(*) AS n_rows, count(*) FILTER (WHERE published_year IS NULL) AS n_null,
         count(*) FILTER (WHERE published_year = '') AS n_empty,
         count(*) FILTER (WHERE published_year <> '' AND regexp_full_match(published_year, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS n_blank,
         count(*) FILTER (WHERE published_year <> '' AND NOT regexp_full_match(published_year, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')
                          AND regexp_matches(published_year, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded,
         count(*) FILTER (WHERE regexp_matches(published_year, '[^\x00-\x7F]')) AS n_non_ascii,
         count(DISTINCT published_year) AS n_distinct
  FROM citation_records
UNION ALL
  SELECT 'journal' AS column, count(*) AS n_rows, count(*) FILTER (WHERE journal IS NULL) AS n_null,
         count(*) FILTER (WHERE journal = '') AS n_empty,
         count(*) FILTER (WHERE journal <> '' AND regexp_full_match(journal, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS n_blank,
         count(*) FILTER (WHERE journal <> '' AND NOT regexp_full_match(journal, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')
                          AND regexp_matches(journal, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded,
         count(*) FILTER (WHERE regexp_matches(journal, '[^\x00-\x7F]')) AS n_non_ascii,
         count(DISTINCT journal) AS n_distinct
  FROM citation_records
UNION ALL
  SELECT 'study' AS column, count(*) AS n_rows, count(*) FILTER (WHERE study IS NULL) AS n_null,
         count(*) FILTER (WHERE study = '') AS n_empty,
         count(*) FILTER (WHERE study <> '' AND regexp_full_match(study, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS n_blank,
         count(*) FILTER (WHERE study <> '' AND NOT regexp_full_match(study, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')
                          AND regexp_matches(study, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded,
         count(*) FILTER (WHERE regexp_matches(study, '[^\x00-\x7F]')) AS n_non_ascii,
         count(DISTINCT study) AS n_distinct
  FROM citation_records
UNION ALL
  SELECT 'tags' AS column, count(*) AS n_rows, count(*) FILTER (WHERE tags IS NULL) AS n_null,
         count(*) FILTER (WHERE tags = '') AS n_empty,
         count(*) FILTER (WHERE tags <> '' AND regexp_full_match(tags, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS n_blank,
         count(*) FILTER (WHERE tags <> '' AND NOT regexp_full_match(tags, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')
                          AND regexp_matches(tags, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded,
         count(*) FILTER (WHERE regexp_matches(tags, '[^\x00-\x7F]')) AS n_non_ascii,
         count(DISTINCT tags) AS n_distinct
  FROM citation_records
UNION ALL
  SELECT 'language' AS column, count(*) AS n_rows, count(*) FILTER (WHERE language IS NULL) AS n_null,
         count(*) FILTER (WHERE language = '') AS n_empty,
         count(*) FILTER (WHERE language <> '' AND regexp_full_match(language, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS n_blank,
         count(*) FILTER (WHERE language <> '' AND NOT regexp_full_match(language, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')
                          AND regexp_matches(language, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded,
         count(*) FILTER (WHERE regexp_matches(language, '[^\x00-\x7F]')) AS n_non_ascii,
         count(DISTINCT language) AS n_distinct
  FROM citation_records
