-- Raw keys carrying at least one percent of all messages, with exact counts.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_key FROM messages),
g AS (SELECT msg_key, count(*) AS c FROM m GROUP BY msg_key)
SELECT msg_key, c::BIGINT AS approx_count FROM g WHERE c >= 0.01 * (SELECT sum(c) FROM g)
