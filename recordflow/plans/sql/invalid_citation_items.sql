SELECT citation_code, reason FROM (
  SELECT citation_code, 'year_not_number' AS reason FROM citation_items
    WHERE list_contains(map_keys(item), 'publishedYear') AND item['publishedYear'].N IS NULL
  UNION ALL
  SELECT citation_code, 'no_title' FROM citation_items WHERE NOT list_contains(map_keys(item), 'title')
  UNION ALL
  SELECT citation_code, 'title_not_text' FROM citation_items
    WHERE list_contains(map_keys(item), 'title') AND item['title'].S IS NULL
  UNION ALL
  SELECT citation_code, 'empty_value' FROM citation_items
    WHERE len(list_filter(map_values(item), lambda v: v IS NULL OR (v.S IS NULL AND v.N IS NULL))) > 0
  UNION ALL
  SELECT citation_code, 'key_mismatch' FROM citation_items
    WHERE item['citationCode'].S IS NULL OR item['citationCode'].S <> citation_code
) r
