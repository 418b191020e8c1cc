-- Rows and payload bytes per route of every delivered row; unroutable rows form one null route.
WITH k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM messages),
c AS (SELECT *, msg_key IS NOT NULL AND position('_' IN ck) > 0 AND split_part(ck, '_', 1) <> ''
                AND split_part(ck, '_', 2) <> '' AS ok FROM k)
SELECT CASE WHEN ok THEN split_part(ck, '_', 1) END AS source_system,
       CASE WHEN ok THEN split_part(ck, '_', 2) END AS table_name,
       count(*)::BIGINT AS n_rows, coalesce(sum(octet_length(encode(payload))), 0)::BIGINT AS n_bytes
FROM c GROUP BY ALL
