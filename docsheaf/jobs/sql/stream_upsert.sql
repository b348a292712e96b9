WITH latest AS (
    FROM artist_updates
    WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY seq DESC) = 1
)
SELECT artist_id, if(seq IS NULL, artists.artist_name, latest.artist_name) AS artist_name,
    if(seq IS NULL, artists.tags, latest.tags) AS tags, genre, artists.plays, seq AS last_seq
FROM artists FULL JOIN latest USING (artist_id)
