WITH trip AS (
    SELECT *,
        regexp_extract_all(lower(reason), '[\p{L}\p{N}_]+') AS reason_words,
        regexp_extract_all(lower(airport), '[\p{L}\p{N}_]+') AS airport_words
    FROM trips
), tested AS (
    SELECT trip_id,
        list_contains(reason_words, 'industry') IS TRUE AS industry,
        (participants >= 5) IS TRUE AS large,
        list_contains(airport_words, 'qza') IS TRUE AS via_qza,
        (list_max(fares) > 1000) IS TRUE AS costly
    FROM trip
)
SELECT 'and' AS search, trip_id FROM tested WHERE industry AND large
UNION ALL
SELECT 'or', trip_id FROM tested WHERE industry OR via_qza
UNION ALL
SELECT 'not', trip_id FROM tested WHERE NOT large
UNION ALL
SELECT 'not_array', trip_id FROM tested WHERE NOT costly
UNION ALL
SELECT 'nested', trip_id FROM tested
WHERE (industry OR (large AND via_qza)) AND NOT (via_qza AND costly)
