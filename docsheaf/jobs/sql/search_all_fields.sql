WITH joined AS (
    SELECT *, concat_ws(' ', reason, airport, trip_tag, notes, array_to_string(stops, ' ')) AS text
    FROM trips
), trip AS (
    SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words,
        list_contains(words, 'ferry')
            OR list_bool_or([word LIKE 'me%' FOR word IN words]) AS has_any
    FROM joined
)
SELECT 'any' AS search, trip_id FROM trip WHERE has_any
UNION ALL
SELECT 'all', trip_id FROM trip
WHERE list_has_all(words, ['industry', 'velmo'])
    AND list_bool_or([word LIKE 'q_a' FOR word IN words])
UNION ALL
SELECT 'named', trip_id FROM trip
WHERE list_has_any(regexp_extract_all(lower(notes), '[\p{L}\p{N}_]+'), ['harbor', '12'])
    OR participants = 12
UNION ALL
SELECT 'filtered', trip_id FROM trip
WHERE has_any AND trip_date >= TIMESTAMPTZ '2024-01-01 00:00:00Z'
