SELECT type_name, doc_id, doc_version, index_name AS from_index, doc_json
FROM doc_store
QUALIFY row_number() OVER (PARTITION BY type_name, doc_id ORDER BY doc_version DESC, doc_no) = 1
