SELECT attribute, tag, count(*) AS n_items FROM (
  SELECT e.key AS attribute,
         CASE WHEN e.value.S IS NOT NULL AND e.value.N IS NOT NULL THEN 'SN'
              WHEN e.value.S IS NOT NULL THEN 'S' WHEN e.value.N IS NOT NULL THEN 'N' END AS tag
  FROM (SELECT unnest(map_entries(item)) AS e FROM citation_items) s
) t GROUP BY attribute, tag
