WITH f AS (
  SELECT file_name, count(*) AS n_lines, bool_and(ends_with(text, chr(13))) AS crlf,
         max(CASE WHEN line_no = 1 THEN text END) AS first
  FROM citation_export_lines GROUP BY file_name
),
h AS (
  SELECT *, string_split(regexp_replace(regexp_replace(first, '^\x{FEFF}', ''), '\r$', ''), ',') AS header FROM f
)
SELECT file_name, n_lines, coalesce(starts_with(first, chr(65279)), false) AS has_bom, crlf, header,
       list_filter(['Title', 'Authors', 'Abstract', 'Published Year', 'Journal', 'Study', 'Tags'],
                   lambda x: NOT coalesce(list_contains(header, x), false)) AS missing
FROM h
