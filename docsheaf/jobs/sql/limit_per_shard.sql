SELECT index_name, shard,
    row_number() OVER (PARTITION BY index_name, shard ORDER BY doc_no)::INTEGER AS position,
    doc_no, type_name, doc_id
FROM doc_store
QUALIFY position <= 10
