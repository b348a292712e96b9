WITH appends AS (
    SELECT index_name, type_name, count(*) AS n_new, unnest([true, false]) AS auto_create
    FROM doc_patches
    GROUP BY index_name, type_name
), stored AS (
    SELECT index_name, type_name, count(*) AS n_old FROM doc_store GROUP BY ALL
)
SELECT auto_create, index_name, type_name,
    CASE WHEN n_old > 0 THEN 'appended' WHEN auto_create THEN 'created' ELSE 'refused' END
        AS outcome,
    if(outcome = 'refused', 0, n_new) AS n_written,
    coalesce(n_old, 0) + n_written AS n_after
FROM appends LEFT JOIN stored USING (index_name, type_name)
