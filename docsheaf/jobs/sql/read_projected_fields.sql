SELECT artist_id::VARCHAR AS doc_id, artist_name AS name, links.picture, plays
FROM artists
WHERE list_contains(tags, 'live')
