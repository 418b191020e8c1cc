-- Landed rows per landable message of consumer ingest's topics: as many as its delivered copies.
WITH s AS (SELECT DISTINCT trim(unnest(string_split(topic_list, ',')), ' ') AS topic FROM subscriptions
           WHERE consumer = 'ingest'),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM messages WHERE topic IN (SELECT topic FROM s))
SELECT topic, part_id, msg_offset, count(*)::BIGINT AS n_rows
FROM k WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0 AND split_part(ck, '_', 1) <> ''
  AND split_part(ck, '_', 2) <> '' AND payload IS NOT NULL
GROUP BY topic, part_id, msg_offset
