SELECT unnest(['collection', 'json', 'by_year']) AS sink, trip_id, reason, trip_date, stops
FROM trips
