WITH lines AS (
  SELECT DISTINCT file_name, arrived_at, line_no, line FROM ledger_file_lines
),
fields AS (
  SELECT file_name, arrived_at, line_no, line,
    regexp_replace(substr(line, 9, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS posting_text,
    regexp_replace(substr(line, 38, 30), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS debitAccount,
    regexp_replace(substr(line, 69, 30), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS creditAccount,
    regexp_replace(substr(line, 117, 14), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount_text
  FROM lines
  WHERE NOT starts_with(line, 'FHA000000') AND length(line) > 130
),
entries AS (
  SELECT *, CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+')
                 THEN TRY_CAST(amount_text AS BIGINT) END AS value
  FROM fields
),
good AS (SELECT * FROM entries WHERE value IS NOT NULL)
SELECT side, account, count(*) AS n FROM (
  SELECT 'debit' AS side, debitAccount AS account FROM entries
  UNION ALL
  SELECT 'credit' AS side, creditAccount AS account FROM entries
) s
WHERE NOT regexp_full_match(account, '[0-9]{8}')
GROUP BY side, account
