WITH trip AS (
    SELECT *,
        regexp_extract_all(lower(airport), '[\p{L}\p{N}_]+') AS airport_words,
        regexp_extract_all(lower(reason), '[\p{L}\p{N}_]+') AS reason_words
    FROM trips
), tested AS (
    SELECT 'equals' AS predicate, trip_id, airport = 'QZA' AS by_sql,
        list_contains(airport_words, 'qza') AS by_search,
        list_contains(airport_words, 'QZA') AS by_strict
    FROM trip
    UNION ALL
    SELECT 'in', trip_id, airport IN ('QZA', 'VXQ'),
        list_has_any(airport_words, ['qza', 'vxq']),
        list_has_any(airport_words, ['QZA', 'VXQ'])
    FROM trip
    UNION ALL
    SELECT 'starts', trip_id, airport LIKE 'Q%',
        list_bool_or([word LIKE 'q%' FOR word IN airport_words]),
        list_bool_or([word LIKE 'Q%' FOR word IN airport_words])
    FROM trip
    UNION ALL
    SELECT 'ends', trip_id, airport LIKE '%A',
        list_bool_or([word LIKE '%a' FOR word IN airport_words]),
        list_bool_or([word LIKE '%A' FOR word IN airport_words])
    FROM trip
    UNION ALL
    SELECT 'contains', trip_id, reason LIKE '%us%',
        list_bool_or([word LIKE '%us%' FOR word IN reason_words]),
        list_bool_or([word LIKE '%us%' FOR word IN reason_words])
    FROM trip
    UNION ALL
    SELECT 'phrase', trip_id, reason LIKE '%family v%',
        list_bool_or([word LIKE '%family v%' FOR word IN reason_words]),
        list_bool_or([word LIKE '%family v%' FOR word IN reason_words])
    FROM trip
), passing AS (
    SELECT predicate, trip_id, unnest([
        if(by_sql, 'sql', NULL),
        if(by_search AND (predicate <> 'in' OR by_sql), 'search', NULL),
        if(by_search AND by_sql, 'both', NULL),
        if(by_strict AND by_sql, 'strict', NULL)
    ]) AS mode
    FROM tested
), cases AS (
    SELECT predicate, unnest(['sql', 'search', 'both', 'strict']) AS mode
    FROM unnest(['equals', 'in', 'starts', 'ends', 'contains', 'phrase']) AS names(predicate)
)
SELECT predicate, mode, count(trip_id) AS n_docs, max(trip_id) AS max_trip_id
FROM cases LEFT JOIN passing USING (predicate, mode)
GROUP BY predicate, mode
