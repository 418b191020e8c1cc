-- Latest value per partition and key of ops.audit; a null value deletes the key.
WITH m AS (SELECT DISTINCT part_id, msg_offset, msg_key, payload FROM messages
           WHERE topic = 'ops.audit' AND msg_key IS NOT NULL),
l AS (SELECT part_id, msg_key, max_by(payload, msg_offset) AS payload, max(msg_offset) AS msg_offset
      FROM m GROUP BY part_id, msg_key)
SELECT * FROM l WHERE payload IS NOT NULL
