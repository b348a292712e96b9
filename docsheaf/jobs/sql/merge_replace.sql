WITH writes AS (
    SELECT DISTINCT * FROM artist_updates WHERE artist_id IS NOT NULL
), summary AS (
    SELECT artist_id, count(*) AS n,
        arg_max({name: artist_name, links: links, tags: tags}, seq) AS newest
    FROM writes
    GROUP BY artist_id
)
SELECT artist_id, if(n IS NULL, artist_name, newest.name) AS artist_name,
    if(n IS NULL, genre, NULL) AS genre,
    if(n IS NULL, links.url, newest.links.url) AS url,
    if(n IS NULL, links.picture, newest.links.picture) AS picture,
    if(n IS NULL, links.feed, NULL) AS feed,
    if(n IS NULL, tags, newest.tags) AS tags,
    if(n IS NULL, plays, NULL) AS plays,
    coalesce(doc_version, 0) + coalesce(n, 0) AS doc_version
FROM artists FULL JOIN summary USING (artist_id)
