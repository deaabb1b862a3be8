WITH lines AS (
  SELECT DISTINCT file_name, arrived_at, line_no, line FROM ledger_file_lines
  QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_name)
),
dates AS (
  SELECT file_name, TRY_STRPTIME(substr(line, 9, 8), '%Y%m%d')::DATE AS posting_date FROM lines
  WHERE NOT starts_with(line, 'FHA000000') AND length(line) > 130 AND regexp_full_match(substr(line, 9, 8), '[0-9]{8}')
),
periods AS (
  SELECT split_part(file_name, '_', 2) AS entity, file_name, min(posting_date) AS low, max(posting_date) AS high
  FROM dates WHERE posting_date IS NOT NULL AND file_name LIKE '%\_%\_%' ESCAPE '\' GROUP BY ALL
)
SELECT a.entity, a.file_name AS file_a, b.file_name AS file_b, greatest(a.low, b.low) AS overlap_from, least(a.high, b.high) AS overlap_to
FROM periods a JOIN periods b ON a.entity = b.entity AND a.file_name < b.file_name AND a.low <= b.high AND b.low <= a.high
