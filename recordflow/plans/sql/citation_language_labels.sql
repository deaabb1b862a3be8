SELECT language, nullif(CASE lower(trim(language))
    WHEN 'eng' THEN 'en'
    WHEN 'english' THEN 'en'
    WHEN 'por' THEN 'pt'
    WHEN 'portuguese' THEN 'pt'
    WHEN 'spa' THEN 'es'
    WHEN 'spanish' THEN 'es'
    WHEN 'fra' THEN 'fr'
    WHEN 'fre' THEN 'fr'
    WHEN 'french' THEN 'fr'
    WHEN 'deu' THEN 'de'
    WHEN 'ger' THEN 'de'
    WHEN 'german' THEN 'de'
    WHEN 'ita' THEN 'it'
    WHEN 'italian' THEN 'it'
    WHEN 'rus' THEN 'ru'
    WHEN 'russian' THEN 'ru'
    WHEN 'zho' THEN 'zh'
    WHEN 'chi' THEN 'zh'
    WHEN 'chinese' THEN 'zh'
    ELSE lower(trim(language)) END, '') AS code, count(*) AS n
FROM citation_records GROUP BY language
