WITH trip AS (
    SELECT *,
        regexp_extract_all(lower(reason), '[\p{L}\p{N}_]+') AS reason_words,
        regexp_extract_all(lower(notes), '[\p{L}\p{N}_]+') AS notes_words,
        regexp_extract_all(lower(array_to_string(stops, ' ')), '[\p{L}\p{N}_]+') AS stops_words
    FROM trips
)
SELECT trip_id, list_filter([
    if(list_contains(reason_words, 'industry'), 'industry', NULL),
    if(list_bool_or([word LIKE 'delay%' FOR word IN notes_words]), 'delayed', NULL),
    if(participants >= 10, 'group', NULL),
    if(reason IS NULL, 'no_reason', NULL),
    if(list_contains(stops_words, 'velmo'), 'via_velmo', NULL)
], lambda name: name IS NOT NULL) AS matched
FROM trip
WHERE len(matched) > 0
