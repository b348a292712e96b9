SELECT collection, artist_id, artist_name, links, tags, doc_version, seq, album_id, title
FROM (
    SELECT 'artists' AS collection, * FROM artists
    UNION ALL BY NAME
    SELECT 'artist_updates' AS collection, * FROM artist_updates
    UNION ALL BY NAME
    SELECT 'albums' AS collection, * FROM albums
)
