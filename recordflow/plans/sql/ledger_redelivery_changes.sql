WITH lines AS (SELECT DISTINCT file_name, arrived_at, line_no, line FROM ledger_file_lines),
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
totals AS (
  SELECT file_name, arrived_at, debitAccount, creditAccount, sum(value) AS total, count(*) AS n FROM entries GROUP BY ALL
),
deliveries AS (
  SELECT file_name, arrived_at, lag(arrived_at) OVER (PARTITION BY file_name ORDER BY arrived_at) AS prev_at
  FROM (SELECT DISTINCT file_name, arrived_at FROM lines)
),
now AS (SELECT t.* FROM totals t JOIN deliveries USING (file_name, arrived_at) WHERE prev_at IS NOT NULL),
before AS (
  SELECT d.file_name, d.arrived_at, t.debitAccount, t.creditAccount, t.total AS prev_total, t.n AS prev_n
  FROM deliveries d JOIN totals t ON t.file_name = d.file_name AND t.arrived_at = d.prev_at
)
SELECT file_name, arrived_at, debitAccount, creditAccount, coalesce(prev_total, 0)::DECIMAL(38,0) AS prev_total,
  coalesce(total, 0)::DECIMAL(38,0) AS total, coalesce(prev_n, 0) AS prev_entries, coalesce(n, 0) AS n_entries
FROM now FULL JOIN before USING (file_name, arrived_at, debitAccount, creditAccount)
WHERE coalesce(prev_total, 0) <> coalesce(total, 0) OR coalesce(prev_n, 0) <> coalesce(n, 0)
