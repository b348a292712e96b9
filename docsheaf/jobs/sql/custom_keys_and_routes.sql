SELECT 'decade-' || (floor(release_year / 10) * 10)::BIGINT || '/album' AS resource,
    artist_id || ':' || release_year AS doc_id, artist_id::VARCHAR AS routing,
    max(album_id) AS album_id, last(title ORDER BY album_id) AS title,
    count(DISTINCT album_id) AS doc_version
FROM albums
WHERE artist_id IS NOT NULL AND release_year IS NOT NULL
GROUP BY artist_id, release_year
