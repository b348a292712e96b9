WITH trip AS (
    SELECT *,
        regexp_extract_all(lower(notes), '[\p{L}\p{N}_]+') AS notes_words,
        regexp_extract_all(lower(reason), '[\p{L}\p{N}_]+') AS reason_words,
        regexp_extract_all(lower(array_to_string(stops, ' ')), '[\p{L}\p{N}_]+') AS stops_words
    FROM trips
)
SELECT 'prefix' AS search, trip_id FROM trip
WHERE list_bool_or([word LIKE 'harb%' FOR word IN notes_words])
UNION ALL
SELECT 'prefix_strict', trip_id FROM trip
WHERE list_bool_or([word LIKE 'Harb%' FOR word IN notes_words])
UNION ALL
SELECT 'suffix', trip_id FROM trip WHERE list_bool_or([word LIKE '%port' FOR word IN notes_words])
UNION ALL
SELECT 'contains', trip_id FROM trip
WHERE list_bool_or([word LIKE '%us%' FOR word IN reason_words])
UNION ALL
SELECT 'prefix_array', trip_id FROM trip
WHERE list_bool_or([word LIKE 'brü%' FOR word IN stops_words])
UNION ALL
SELECT 'keyword_strict', trip_id FROM trip WHERE trip_tag LIKE 'Long%'
UNION ALL
SELECT 'keyword_star', trip_id FROM trip WHERE trip_tag LIKE '%*%'
