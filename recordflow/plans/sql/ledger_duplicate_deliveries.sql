WITH lines AS (
  SELECT DISTINCT file_name, arrived_at, line_no, line FROM ledger_file_lines
),
files AS (
  SELECT file_name, count(DISTINCT arrived_at) AS n_deliveries, min(arrived_at) AS first_arrived_at,
         max(arrived_at) AS last_arrived_at
  FROM lines GROUP BY file_name HAVING count(DISTINCT arrived_at) >= 2
),
pairs AS (
  SELECT file_name, line_no, line, count(*) AS k FROM lines WHERE file_name IN (SELECT file_name FROM files)
  GROUP BY file_name, line_no, line
)
SELECT f.file_name, f.n_deliveries, f.first_arrived_at, f.last_arrived_at,
       bool_and(p.k = f.n_deliveries) AS identical
FROM files f JOIN pairs p USING (file_name)
GROUP BY f.file_name, f.n_deliveries, f.first_arrived_at, f.last_arrived_at
