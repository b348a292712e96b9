WITH wanted(index_name, type_name) AS (
    VALUES ('media-2024', 'book'), ('media-2024', 'review'), ('media-2024', 'film'),
        ('media-2019', 'book'), ('Media-2024', 'book'), ('sessions', '02')
)
SELECT index_name || '/' || type_name AS resource, count(doc_no) > 0 AS found,
    count(doc_no) AS n_docs, count(parent_id) AS n_matching, count(parent_id) = 0 AS is_empty
FROM wanted LEFT JOIN doc_store USING (index_name, type_name)
GROUP BY resource
