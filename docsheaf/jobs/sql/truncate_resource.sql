SELECT index_name, type_name, count(*) AS n_before,
    count(*) FILTER (
        [index_name, type_name]
            NOT IN (['media-2024', 'book'], ['sessions', '2'], ['media-2019', 'book'])
    ) AS n_after
FROM doc_store
GROUP BY index_name, type_name
