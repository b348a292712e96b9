SELECT lang, count(*) AS n_docs, sum(n_chars)::BIGINT AS total_chars
FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words FROM documents)
WHERE n_chars >= 200 AND list_bool_or([word LIKE 'th%' FOR word IN words])
GROUP BY lang
