SELECT row_number() OVER best::INTEGER AS position, trip_id, participants, trip_date, airport
FROM trips
WHERE list_contains(regexp_extract_all(lower(reason), '[\p{L}\p{N}_]+'), 'industry')
WINDOW best AS (ORDER BY participants DESC NULLS LAST, trip_date DESC NULLS LAST, trip_id)
ORDER BY position
LIMIT 50
