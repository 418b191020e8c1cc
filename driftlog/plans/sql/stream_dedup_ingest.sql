-- Each landable message once.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m)
SELECT split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name, topic, part_id, msg_offset, payload
FROM k WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0 AND split_part(ck, '_', 1) <> ''
  AND split_part(ck, '_', 2) <> '' AND payload IS NOT NULL
