SELECT 'party' AS search, trip_id FROM trips WHERE participants > 3 AND participants <= 10
UNION ALL
SELECT 'open_low', trip_id FROM trips WHERE participants <= 9
UNION ALL
SELECT 'half_year', trip_id FROM trips
WHERE trip_date >= TIMESTAMPTZ '2024-01-01 00:00:00Z'
    AND trip_date < TIMESTAMPTZ '2024-07-01 00:00:00Z'
UNION ALL
SELECT 'fare', trip_id FROM trips
WHERE list_bool_or([fare >= 500 AND fare < 600 FOR fare IN fares])
UNION ALL
SELECT 'keyword', trip_id FROM trips WHERE trip_tag >= 'long-haul' AND trip_tag < 'red'
