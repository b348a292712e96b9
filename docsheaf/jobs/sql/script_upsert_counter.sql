WITH writes AS (
    SELECT *, artist_id NOT IN (SELECT artist_id FROM artists)
        AND seq = min(seq) OVER (PARTITION BY artist_id) AS inserts
    FROM (SELECT DISTINCT * FROM artist_updates WHERE artist_id IS NOT NULL)
), start AS (
    SELECT artist_id, artist_name, tags, plays, doc_version FROM artists
    UNION ALL
    SELECT artist_id, artist_name, tags, plays, 1 FROM writes WHERE inserts
), summary AS (
    SELECT artist_id, count(*) AS n, sum(coalesce(plays, 0)) AS added,
        last(tags ORDER BY seq) AS new_tags
    FROM writes
    WHERE NOT inserts
    GROUP BY artist_id
)
SELECT artist_id, artist_name, if(n IS NULL, tags, new_tags) AS tags,
    if(n IS NULL, plays, coalesce(plays, 0) + added)::BIGINT AS plays,
    coalesce(n, 0) AS touches, doc_version + touches AS doc_version
FROM start LEFT JOIN summary USING (artist_id)
