SELECT artist_id, array_to_string([
    coalesce(cell, '').replace('\', '\\')
        .replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r')
    FOR cell IN [artist_id::VARCHAR, artist_name, links.url, links.picture]
], chr(9)) AS line
FROM (SELECT *, regexp_extract_all(lower(artist_name), '[\p{L}\p{N}_]+') AS words FROM artists)
WHERE list_bool_or([word LIKE 'me%' FOR word IN words])
