WITH lines AS (
  SELECT DISTINCT file_name, arrived_at, line_no, line FROM ledger_file_lines
),
flags AS (
  SELECT file_name, arrived_at, line_no, line,
         starts_with(line, 'FHA000000') AS header,
         NOT starts_with(line, 'FHA000000') AND length(line) > 130 AS entry,
         CASE WHEN regexp_full_match(regexp_replace(substr(line, 117, 14), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(substr(line, 117, 14), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS value
  FROM lines
)
SELECT file_name, arrived_at, count(*) AS n_lines,
       count(*) FILTER (WHERE line = '') AS n_blank,
       count(*) FILTER (WHERE header) AS n_headers,
       count(*) FILTER (WHERE NOT header AND line <> '' AND NOT entry) AS n_short,
       count(*) FILTER (WHERE entry) AS n_entries,
       count(*) FILTER (WHERE entry AND value IS NULL) AS n_bad_amount,
       CAST(coalesce(sum(value) FILTER (WHERE entry), 0) AS DECIMAL(38,0)) AS total_value,
       count(*) FILTER (WHERE entry AND value IS NULL) = 0
         AND coalesce(bool_or(line_no = 1 AND header), false) AS valid
FROM flags GROUP BY file_name, arrived_at
