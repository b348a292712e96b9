WITH writes AS (
    SELECT DISTINCT * FROM artist_updates WHERE artist_id IS NOT NULL
), summary AS (
    SELECT artist_id, count(*) AS n,
        sum(coalesce(plays, 0)) AS added
    FROM writes
    GROUP BY artist_id
)
SELECT binding, artist_id, coalesce(n, 0) AS touches,
    if(n IS NULL, plays, coalesce(plays, 0) + if(binding = 'fields', added, 2 * n))::BIGINT
        AS plays,
    coalesce(doc_version, 0) + coalesce(n, 0) AS doc_version
FROM (SELECT *, unnest(['fields', 'literal']) AS binding FROM artists)
LEFT JOIN summary USING (artist_id)
