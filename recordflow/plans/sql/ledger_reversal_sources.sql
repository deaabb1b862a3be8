WITH lines AS (
  SELECT DISTINCT file_name, arrived_at, line_no, line FROM ledger_file_lines
  QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_name)
),
fields AS (
  SELECT file_name, arrived_at, line_no,
    regexp_replace(substr(line, 9, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS posting_text,
    regexp_replace(substr(line, 38, 30), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS debitAccount,
    regexp_replace(substr(line, 69, 30), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS creditAccount,
    regexp_replace(substr(line, 99, 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS currency,
    regexp_replace(substr(line, 117, 14), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount_text
  FROM lines
  WHERE NOT starts_with(line, 'FHA000000') AND length(line) > 130
),
entries AS (
  SELECT *, CASE WHEN regexp_full_match(posting_text, '[0-9]{8}') THEN TRY_STRPTIME(posting_text, '%Y%m%d')::DATE END AS posting_date,
    TRY_CAST(amount_text AS BIGINT) AS value
  FROM fields WHERE regexp_full_match(amount_text, '[+-]?[0-9]+') AND TRY_CAST(amount_text AS BIGINT) IS NOT NULL
),
dated AS (SELECT * FROM entries WHERE posting_date IS NOT NULL)
SELECT r.file_name, r.line_no, r.debitAccount, r.creditAccount, -r.value::DECIMAL(28,0) AS amount, r.posting_date,
  s.posting_date AS source_date, s.file_name AS source_file, s.line_no AS source_line
FROM dated r LEFT JOIN dated s
  ON s.debitAccount = r.debitAccount AND s.creditAccount = r.creditAccount AND s.value = -r.value AND s.posting_date <= r.posting_date
WHERE r.value < 0
QUALIFY row_number() OVER (PARTITION BY r.file_name, r.line_no
                           ORDER BY s.posting_date DESC NULLS LAST, s.file_name DESC, s.line_no DESC) = 1
