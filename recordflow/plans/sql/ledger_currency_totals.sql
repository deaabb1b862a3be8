WITH lines AS (
  SELECT DISTINCT file_name, arrived_at, line_no, line FROM ledger_file_lines
),
latest AS (
  SELECT l.* FROM lines l
  JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM lines GROUP BY file_name) m
    USING (file_name, arrived_at)
),
fields AS (
  SELECT file_name, arrived_at, line_no, line,
    regexp_replace(substr(line, 9, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS posting_text,
    regexp_replace(substr(line, 99, 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS currency,
    regexp_replace(substr(line, 38, 30), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS debitAccount,
    regexp_replace(substr(line, 69, 30), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS creditAccount,
    regexp_replace(substr(line, 117, 14), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount_text
  FROM latest
  WHERE NOT starts_with(line, 'FHA000000') AND length(line) > 130
),
entries AS (
  SELECT *, CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+')
                 THEN TRY_CAST(amount_text AS BIGINT) END AS value
  FROM fields
),
good AS (SELECT * FROM entries WHERE value IS NOT NULL)
SELECT debitAccount, currency, CAST(sum(value) AS DECIMAL(38,0)) AS total_value, count(*) AS n_entries
FROM good GROUP BY debitAccount, currency
