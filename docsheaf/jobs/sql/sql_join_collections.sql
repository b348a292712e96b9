SELECT DISTINCT album_id, artist_id, artist_name, links.picture, title, release_year
FROM albums JOIN artists USING (artist_id)
