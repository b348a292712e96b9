SELECT 'harbor/' || strftime(make_timestamp(epoch_us(trip_date)), '%Y') AS resource,
    trip_id::VARCHAR AS doc_id, airport, participants, trip_date
FROM trips
WHERE list_contains(regexp_extract_all(lower(notes), '[\p{L}\p{N}_]+'), 'harbor')
    AND participants >= 2 AND trip_date IS NOT NULL
