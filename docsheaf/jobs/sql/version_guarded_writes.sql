WITH history AS (
    SELECT artist_id, NULL AS seq, doc_version, artist_name FROM artists
    UNION
    SELECT artist_id, seq, doc_version, artist_name FROM artist_updates
    WHERE artist_id IS NOT NULL AND doc_version IS NOT NULL
), compared AS (
    SELECT *, max(doc_version) OVER earlier AS highest
    FROM history
    WINDOW earlier AS (
        PARTITION BY artist_id ORDER BY seq NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), judged AS (
    SELECT *, highest IS NULL OR doc_version > highest OR version_type = 'force'
        OR (version_type = 'external_gte' AND doc_version = highest) AS holds
    FROM (SELECT *, unnest(['external', 'external_gte', 'force']) AS version_type FROM compared)
)
SELECT version_type, artist_id,
    last(artist_name ORDER BY seq NULLS FIRST) FILTER (holds) AS artist_name,
    last(doc_version ORDER BY seq NULLS FIRST) FILTER (holds) AS doc_version,
    max(seq) FILTER (holds) AS last_seq,
    count(seq) FILTER (holds) AS n_accepted,
    count(seq) FILTER (NOT holds) AS n_conflicts
FROM judged
GROUP BY version_type, artist_id
