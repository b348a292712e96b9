WITH parent AS (
    SELECT artist_id, [{artist_name: artist_name, genre: genre}] AS bag FROM artists
), child AS (
    SELECT artist_id, list({album_id: album_id, title: title} ORDER BY album_id) AS bag
    FROM albums
    GROUP BY artist_id
)
SELECT artist_id, coalesce(parent.bag, []) AS parents, coalesce(child.bag, []) AS children
FROM parent FULL JOIN child USING (artist_id)
