SELECT 'events-' || event_type AS index_name, strftime(ts, '%Y-%m-%d') AS type_name,
    count(*) AS n_docs, min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM events
WHERE ts IS NOT NULL AND event_type <> ''
GROUP BY ALL
