-- Every delivered landable row of consumer ingest's subscribed topics, copies included.
WITH s AS (SELECT DISTINCT trim(unnest(string_split(topic_list, ',')), ' ') AS topic FROM subscriptions
           WHERE consumer = 'ingest'),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM messages WHERE topic IN (SELECT topic FROM s))
SELECT split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name, topic, part_id, msg_offset, payload
FROM k WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0 AND split_part(ck, '_', 1) <> ''
  AND split_part(ck, '_', 2) <> '' AND payload IS NOT NULL
