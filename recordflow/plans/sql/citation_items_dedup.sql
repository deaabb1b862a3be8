SELECT citation_code, item FROM (
  SELECT citation_code, item, row_number() OVER (PARTITION BY list_sort(list_transform(list_filter(map_entries(item), lambda e: e.key <> 'citationCode'), lambda e: {'k': e.key, 's': e.value.S, 'n': e.value.N, 'z': e.value IS NULL})) ORDER BY citation_code) AS rn FROM citation_items
) r WHERE rn = 1
