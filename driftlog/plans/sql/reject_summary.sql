-- Unlandable messages per topic and reason.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
c AS (SELECT *, CASE WHEN msg_key IS NULL THEN 'null_key'
                     WHEN position('_' IN ck) = 0 OR split_part(ck, '_', 1) = '' OR split_part(ck, '_', 2) = '' THEN 'bad_key'
                     WHEN payload IS NULL THEN 'null_payload' END AS reason FROM k)
SELECT topic, reason, count(*)::BIGINT AS n_messages,
       (count(DISTINCT msg_key) + max(CASE WHEN msg_key IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_raw_keys
FROM c WHERE reason IS NOT NULL GROUP BY topic, reason
