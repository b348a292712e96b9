WITH counts AS (
    SELECT count(*) AS n_all, count(reason) AS reason, count(participants) AS participants,
        count(airport) AS airport, count(trip_tag) AS trip_tag, count(trip_date) AS trip_date,
        count(list_max(stops)) AS stops, count(list_max(fares)) AS fares, count(notes) AS notes
    FROM trips
)
SELECT field, n_all, n_exists, n_all - n_exists AS n_missing
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_all) INTO NAME field VALUE n_exists)
