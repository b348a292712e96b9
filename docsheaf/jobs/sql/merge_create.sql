WITH writes AS (
    SELECT DISTINCT * FROM artist_updates WHERE artist_id IS NOT NULL
), summary AS (
    SELECT artist_id, count(*) AS n,
        arg_min({name: artist_name, links: links, tags: tags}, seq) AS oldest
    FROM writes
    GROUP BY artist_id
)
SELECT artist_id, artist_name, genre, links.url, links.picture, links.feed, tags, plays,
    doc_version, coalesce(n, 0) AS n_conflicts
FROM artists LEFT JOIN summary USING (artist_id)
UNION ALL
SELECT artist_id, oldest.name, NULL, oldest.links.url, oldest.links.picture, NULL, oldest.tags,
    NULL, 1, n - 1
FROM summary ANTI JOIN artists USING (artist_id)
