WITH writes AS (
    SELECT DISTINCT * FROM artist_updates WHERE artist_id IS NOT NULL
), summary AS (
    SELECT artist_id, count(*) AS n,
        flatten(list(coalesce(tags, []))) AS added
    FROM writes
    GROUP BY artist_id
)
SELECT artist_id,
    if(n IS NULL, tags, list_sort(list_distinct(coalesce(tags, []) || added))) AS tags,
    coalesce(doc_version, 0) + coalesce(n, 0) AS doc_version
FROM artists LEFT JOIN summary USING (artist_id)
