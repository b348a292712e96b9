SELECT DISTINCT album_id, 'catalog' AS index_name, media_type AS type_name, title, release_year
FROM albums
WHERE media_type <> ''
