-- Every distinct raw key with its route or the reason it has none.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_key FROM messages),
g AS (SELECT msg_key, count(*)::BIGINT AS n_messages FROM m GROUP BY msg_key),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM g),
c AS (SELECT *, CASE WHEN msg_key IS NULL THEN 'null_key'
                     WHEN position('_' IN ck) = 0 THEN 'too_few_tokens'
                     WHEN split_part(ck, '_', 1) = '' OR split_part(ck, '_', 2) = '' THEN 'empty_token' END AS reason
      FROM k)
SELECT msg_key, CASE WHEN reason IS NULL THEN split_part(ck, '_', 1) END AS source_system,
       CASE WHEN reason IS NULL THEN split_part(ck, '_', 2) END AS table_name, reason, n_messages
FROM c
