WITH trip AS (
    SELECT *, [reason, airport, notes] || coalesce(stops, []) AS texts,
        [
            if(
                regexp_full_match(text, '[\t-\r\x1c-\x1f\p{Z}]*')
                    AND NOT regexp_matches(text, '[\x{a0}\x{2007}\x{202f}]'),
                NULL, text
            )
            FOR text IN texts
        ] AS kept
    FROM trips
)
SELECT trip_id, kept[1] AS reason, kept[2] AS airport, kept[3] AS notes,
    if(stops IS NULL, NULL, kept[4:]) AS stops,
    (list_count(texts) - list_count(kept))::INTEGER AS n_blanked
FROM trip
