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
steps AS (
  SELECT *, posting_date - lag(posting_date) OVER same > 3 AS parted FROM entries WHERE posting_date IS NOT NULL
  WINDOW same AS (PARTITION BY debitAccount, creditAccount, currency, value ORDER BY posting_date)
),
numbered AS (
  SELECT *, count(CASE WHEN parted THEN 1 END) OVER (
    PARTITION BY debitAccount, creditAccount, currency, value ORDER BY posting_date ROWS UNBOUNDED PRECEDING) AS part
  FROM steps
)
SELECT debitAccount, creditAccount, currency, value AS amount, min(posting_date) AS first_date, max(posting_date) AS last_date,
  count(*) AS n_entries, count(DISTINCT file_name) AS n_files
FROM numbered GROUP BY debitAccount, creditAccount, currency, value, part HAVING count(DISTINCT file_name) > 1
