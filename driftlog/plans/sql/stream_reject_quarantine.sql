-- Every delivered row that cannot be landed, with the reason.
WITH k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM messages),
c AS (SELECT *, CASE WHEN msg_key IS NULL THEN 'null_key'
                     WHEN position('_' IN ck) = 0 OR split_part(ck, '_', 1) = '' OR split_part(ck, '_', 2) = '' THEN 'bad_key'
                     WHEN payload IS NULL THEN 'null_payload' END AS reason FROM k)
SELECT topic, part_id, msg_offset, msg_key, reason FROM c WHERE reason IS NOT NULL
