SELECT alias_name, index_name, type_name, doc_id, doc_version
FROM (SELECT DISTINCT * FROM index_aliases) JOIN doc_store USING (index_name)
