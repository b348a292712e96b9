WITH trip AS (
    SELECT *,
        regexp_extract_all(lower(airport), '[\p{L}\p{N}_]+') AS airport_words,
        regexp_extract_all(lower(reason), '[\p{L}\p{N}_]+') AS reason_words,
        regexp_extract_all(lower(array_to_string(stops, ' ')), '[\p{L}\p{N}_]+') AS stops_words
    FROM trips
)
SELECT 'term_lower' AS search, trip_id FROM trip WHERE list_contains(airport_words, 'qza')
UNION ALL
SELECT 'term_upper', trip_id FROM trip WHERE list_contains(airport_words, 'QZA')
UNION ALL
SELECT 'term_keyword', trip_id FROM trip WHERE trip_tag = 'long-haul'
UNION ALL
SELECT 'match_text', trip_id FROM trip WHERE list_has_any(reason_words, ['industry', 'café'])
UNION ALL
SELECT 'match_array', trip_id FROM trip WHERE list_has_any(stops_words, ['port', 'zarnik'])
UNION ALL
SELECT 'null_safe_value', trip_id FROM trip WHERE participants = 3
UNION ALL
SELECT 'null_safe_null', trip_id FROM trip WHERE participants IS NULL
