-- Payloads of each raw key of ops.audit in log order.
WITH m AS (SELECT DISTINCT part_id, msg_offset, msg_key, payload FROM messages WHERE topic = 'ops.audit')
SELECT msg_key, list(payload ORDER BY part_id, msg_offset) AS payloads, count(*)::BIGINT AS n
FROM m GROUP BY msg_key
