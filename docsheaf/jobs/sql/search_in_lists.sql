WITH trip AS (
    SELECT *,
        regexp_extract_all(lower(airport), '[\p{L}\p{N}_]+') AS airport_words
    FROM trips
)
SELECT 'numbers' AS search, trip_id FROM trip WHERE participants IN (2, 3, 12)
UNION ALL
SELECT 'dates', trip_id FROM trip
WHERE trip_date IN (TIMESTAMPTZ '2024-01-01 00:00:00Z', TIMESTAMPTZ '2024-07-01 00:00:00Z')
UNION ALL
SELECT 'keywords', trip_id FROM trip WHERE trip_tag IN ('charter', 'Long-Haul')
UNION ALL
SELECT 'array', trip_id FROM trip WHERE list_has_any(fares, [0, 550])
UNION ALL
SELECT 'analyzed', trip_id FROM trip WHERE list_has_any(airport_words, ['vxq', 'zqo', 'xja'])
UNION ALL
SELECT 'mixed', trip_id FROM trip WHERE participants IN (4, 5)
