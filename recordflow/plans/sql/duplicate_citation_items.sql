SELECT min(citation_code) AS first_code, count(*) AS n_items, list_sort(list(citation_code)) AS codes
FROM (SELECT citation_code, list_sort(list_transform(list_filter(map_entries(item), lambda e: e.key <> 'citationCode'), lambda e: {'k': e.key, 's': e.value.S, 'n': e.value.N, 'z': e.value IS NULL})) AS fp FROM citation_items) s
GROUP BY fp HAVING count(*) >= 2
