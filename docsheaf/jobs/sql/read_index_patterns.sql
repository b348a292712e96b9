FROM (
    SELECT unnest([
        if(index_name IN ('media-2023', 'media-2024') AND type_name = 'book',
            'media-2023,media-2024/book', NULL),
        if(index_name LIKE 'media-%' AND type_name = 'game', 'media-*/game', NULL),
        if(type_name = 'venue', '_all/venue', NULL),
        if(index_name = 'sessions', 'sessions', NULL),
        if(index_name LIKE 'media-20%' AND type_name IN ('book', 'music'),
            'media-20*,media-2024/book,music', NULL)
    ]) AS pattern, index_name, type_name, doc_id, doc_version
    FROM doc_store
)
WHERE pattern IS NOT NULL
