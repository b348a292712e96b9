SELECT coalesce(meta.id, album_id::VARCHAR) AS doc_id, coalesce(meta.routing, category) AS routing,
    coalesce(meta.ttl, '1d') AS ttl, meta.doc_version AS doc_version,
    if(meta.doc_version IS NULL, NULL, 'external') AS version_type, album_id, title
FROM albums
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY album_id DESC) = 1
