WITH lines AS (
  SELECT DISTINCT file_name, arrived_at, line_no, line FROM ledger_file_lines
),
t AS (
  SELECT file_name, arrived_at, line_no AS trailer_line_no, length(line) AS len,
         regexp_replace(substr(line, 117, 14), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS count_text,
         row_number() OVER (PARTITION BY file_name, arrived_at ORDER BY line_no DESC) AS rn
  FROM lines WHERE starts_with(line, 'FTA999999')
),
d AS (
  SELECT file_name, arrived_at, count(*) AS n_lines, max(line_no) AS last_no,
         min(line_no) FILTER (WHERE starts_with(line, 'FHA000000')) AS header_line_no
  FROM lines GROUP BY file_name, arrived_at
),
j AS (
  SELECT d.*, t.trailer_line_no, t.len,
         CASE WHEN regexp_full_match(t.count_text, '[+-]?[0-9]+') THEN TRY_CAST(t.count_text AS BIGINT) END AS declared_lines,
         t.trailer_line_no - d.header_line_no - 1 AS actual_lines
  FROM d LEFT JOIN (SELECT * FROM t WHERE rn = 1) t USING (file_name, arrived_at)
)
SELECT file_name, arrived_at, n_lines, header_line_no, trailer_line_no, declared_lines, actual_lines,
       coalesce(trailer_line_no = last_no, false) AS trailer_is_last,
       coalesce(len > 130, false) AS long_trailer,
       coalesce(declared_lines = actual_lines AND trailer_line_no = last_no, false) AS ok
FROM j
