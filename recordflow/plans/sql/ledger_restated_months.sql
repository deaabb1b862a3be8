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
dated AS (
  SELECT *, date_trunc('month', posting_date)::DATE AS month,
    (date_trunc('month', posting_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS close
  FROM entries WHERE posting_date IS NOT NULL
),
at_close AS (
  SELECT month, debitAccount, sum(value) AS total, count(*) AS n FROM dated d
  WHERE arrived_at = (SELECT max(arrived_at) FROM lines l WHERE l.file_name = d.file_name AND l.arrived_at <= d.close)
  GROUP BY ALL
),
now AS (
  SELECT month, debitAccount, sum(value) AS total, count(*) AS n FROM dated d
  WHERE arrived_at = (SELECT max(arrived_at) FROM lines l WHERE l.file_name = d.file_name) GROUP BY ALL
)
SELECT month, debitAccount, coalesce(c.total, 0) AS closed_total, coalesce(n.total, 0) AS total,
  coalesce(c.n, 0) AS closed_entries, coalesce(n.n, 0) AS n_entries
FROM at_close c FULL JOIN now n USING (month, debitAccount)
WHERE coalesce(c.total, 0) <> coalesce(n.total, 0) OR coalesce(c.n, 0) <> coalesce(n.n, 0)
