SELECT file_name, arrived_at, business_date,
       CAST(floor((epoch_us(arrived_at) - epoch_us(CAST(business_date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS days_late
FROM (
  SELECT DISTINCT file_name, arrived_at,
         TRY_STRPTIME(substr(split_part(file_name, '_', 3), 1, 8), '%Y%m%d')::DATE AS business_date
  FROM ledger_file_lines
) d
WHERE epoch_us(arrived_at) - epoch_us(CAST(business_date AS TIMESTAMP)) > 7 * 86400000000
