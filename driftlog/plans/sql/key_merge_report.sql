-- Routes reached by two or more raw keys.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
r AS (SELECT *, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name FROM k
      WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0
        AND split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '')
, g AS (SELECT source_system, table_name, msg_key, count(*)::BIGINT AS n_messages FROM r GROUP BY ALL)
SELECT *, sum(n_messages) OVER (PARTITION BY source_system, table_name)::BIGINT AS route_messages
FROM g QUALIFY count(*) OVER (PARTITION BY source_system, table_name) > 1
