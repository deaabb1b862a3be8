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
sides AS (
  SELECT debitAccount AS account, date_trunc('month', posting_date)::DATE AS month, value AS debit, 0 AS credit FROM entries
  UNION ALL SELECT creditAccount, date_trunc('month', posting_date)::DATE, 0, value FROM entries
),
months AS (
  SELECT account, month, sum(debit) AS debit_total, sum(credit) AS credit_total FROM sides WHERE month IS NOT NULL GROUP BY ALL
)
SELECT m.account, m.month,
  coalesce((SELECT sum(e.debit_total - e.credit_total) FROM months e WHERE e.account = m.account AND e.month < m.month), 0) AS opening_balance,
  m.debit_total, m.credit_total,
  (SELECT sum(e.debit_total - e.credit_total) FROM months e WHERE e.account = m.account AND e.month <= m.month) AS closing_balance
FROM months m
