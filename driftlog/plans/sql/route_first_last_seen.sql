-- First and last offsets and times per route and partition.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
r AS (SELECT *, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name FROM k
      WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0
        AND split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '')
SELECT source_system, table_name, topic, part_id, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*)::BIGINT AS n_messages, min(msg_ts) AS first_ts,
       max(msg_ts) AS last_ts
FROM r GROUP BY ALL
