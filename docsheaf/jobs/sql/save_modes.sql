WITH counts AS (
    SELECT count(*) FILTER (trip_date < TIMESTAMPTZ '2024-01-01 00:00:00Z') AS old_trips,
        count(*) - old_trips AS new_trips
    FROM trips
), cases AS (
    SELECT *, unnest(['append', 'overwrite', 'error', 'ignore']) AS save_mode
    FROM (SELECT *, unnest(['absent', 'empty', 'filled']) AS start_state FROM counts)
)
SELECT start_state, save_mode,
    CASE
        WHEN start_state <> 'filled' OR old_trips = 0 THEN 'written'
        WHEN save_mode = 'error' THEN 'failed'
        WHEN save_mode = 'ignore' THEN 'skipped'
        ELSE 'written'
    END AS outcome,
    if(start_state = 'filled' AND save_mode <> 'overwrite', old_trips, 0) AS n_old,
    if(outcome = 'written', new_trips, 0) AS n_new
FROM cases
