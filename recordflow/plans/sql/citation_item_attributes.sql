SELECT citation_code, e.key AS attribute,
       CASE WHEN e.value.S IS NOT NULL AND e.value.N IS NOT NULL THEN 'SN'
            WHEN e.value.S IS NOT NULL THEN 'S' WHEN e.value.N IS NOT NULL THEN 'N' END AS tag,
       coalesce(e.value.S, e.value.N) AS value
FROM (SELECT citation_code, unnest(map_entries(item)) AS e FROM citation_items) s
