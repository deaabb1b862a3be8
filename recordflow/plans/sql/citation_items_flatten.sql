SELECT citation_code, item['title'].S AS title, item['authors'].S AS authors,
       item['abstract'].S AS abstract,
       CASE WHEN regexp_full_match(item['publishedYear'].N, '[+-]?[0-9]+') THEN TRY_CAST(item['publishedYear'].N AS INTEGER) END AS published_year,
       item['journal'].S AS journal, item['study'].S AS study, item['tags'].S AS tags
FROM citation_items
