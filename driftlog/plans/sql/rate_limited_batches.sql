-- Batches of at most 200 offsets from each partition's first offset.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset FROM messages),
s AS (SELECT *, (msg_offset - min(msg_offset) OVER (PARTITION BY topic, part_id)) // 200 AS batch_no FROM m)
SELECT topic, part_id, batch_no::BIGINT AS batch_no, count(*)::BIGINT AS n_messages, min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset
FROM s GROUP BY ALL
