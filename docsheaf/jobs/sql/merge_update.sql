WITH writes AS (
    SELECT DISTINCT * FROM artist_updates WHERE artist_id IS NOT NULL
), summary AS (
    SELECT artist_id, count(*) AS n,
        arg_max({name: artist_name, links: links, tags: tags}, seq) AS newest,
        bool_or(links IS NULL) AS was_erased
    FROM writes
    GROUP BY artist_id
)
SELECT artist_id, if(n IS NULL, artist_name, newest.name) AS artist_name, genre,
    if(n IS NULL, links.url, newest.links.url) AS url,
    if(n IS NULL, links.picture, newest.links.picture) AS picture,
    if(was_erased, NULL, links.feed) AS feed,
    if(n IS NULL, tags, newest.tags) AS tags, plays,
    coalesce(doc_version, 0) + coalesce(n, 0) AS doc_version
FROM artists LEFT JOIN summary USING (artist_id)
