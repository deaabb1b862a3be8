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
good AS (SELECT * FROM entries WHERE value IS NOT NULL),
sized AS (
  SELECT *, count(*) OVER (PARTITION BY debitAccount) AS n FROM good
),
big AS (SELECT * FROM sized WHERE n >= 20),
med AS (
  SELECT debitAccount, value AS m FROM (
    SELECT debitAccount, value, n, row_number() OVER (PARTITION BY debitAccount ORDER BY value) AS rn FROM big
  ) r WHERE rn = (n + 1) // 2
),
dev AS (SELECT b.*, abs(b.value - med.m) AS d, med.m FROM big b JOIN med USING (debitAccount)),
mad AS (
  SELECT debitAccount, d AS mad FROM (
    SELECT debitAccount, d, n, row_number() OVER (PARTITION BY debitAccount ORDER BY d) AS rn FROM dev
  ) r WHERE rn = (n + 1) // 2
)
SELECT file_name, arrived_at, line_no, debitAccount, CAST(value AS DECIMAL(28,0)) AS amount,
       CAST(d AS DOUBLE) / CAST(mad AS DOUBLE) AS deviation
FROM dev JOIN mad USING (debitAccount)
WHERE mad > 0 AND d > 10 * mad
