WITH writes AS (
    SELECT DISTINCT * FROM artist_updates WHERE artist_id IS NOT NULL
), summary AS (
    SELECT artist_id, count(*) AS n,
        last(artist_name ORDER BY seq) FILTER (artist_name IS NOT NULL) AS new_name,
        last(links.url ORDER BY seq) FILTER (links.url IS NOT NULL) AS new_url,
        last(links.picture ORDER BY seq) FILTER (links.picture IS NOT NULL) AS new_picture,
        last(tags ORDER BY seq) FILTER (tags IS NOT NULL) AS new_tags
    FROM writes
    GROUP BY artist_id
)
SELECT artist_id, coalesce(new_name, artist_name) AS artist_name, genre,
    coalesce(new_url, links.url) AS url, coalesce(new_picture, links.picture) AS picture,
    links.feed, coalesce(new_tags, tags) AS tags, plays,
    coalesce(doc_version, 0) + coalesce(n, 0) AS doc_version
FROM artists FULL JOIN summary USING (artist_id)
