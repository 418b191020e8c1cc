-- Bare destination paths of a batch of all messages.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
r AS (SELECT *, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name FROM k
      WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0
        AND split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '')
SELECT replace(replace('/lake/landing/' || source_system || '/' || table_name || '/202503290000', '"', ''), '''', '') AS path,
       min(source_system) AS source_system, min(table_name) AS table_name, count(*)::BIGINT AS n_messages
FROM r GROUP BY 1
