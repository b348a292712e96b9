WITH summary AS (
    SELECT artist_id, count(DISTINCT album_id) AS n_albums, min(release_year) AS first_year,
        last(title ORDER BY release_year NULLS FIRST, album_id) AS latest_title
    FROM albums
    GROUP BY artist_id
)
SELECT artist_id, artist_name, genre, n_albums, first_year, latest_title,
    doc_version + if(n_albums IS NULL, 0, 1) AS doc_version
FROM artists LEFT JOIN summary USING (artist_id)
