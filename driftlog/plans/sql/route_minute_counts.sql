-- Messages per route and minute of message time.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
r AS (SELECT *, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name FROM k
      WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0
        AND split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '')
SELECT source_system, table_name, strftime(msg_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS minute,
       count(*)::BIGINT AS n_messages
FROM r WHERE msg_ts IS NOT NULL GROUP BY ALL
