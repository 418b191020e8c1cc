-- Observed range per capped batch and partition, with the batch's text document.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset FROM messages),
s AS (SELECT *, (msg_offset - min(msg_offset) OVER (PARTITION BY topic, part_id)) // 200 AS batch_no FROM m),
r AS (SELECT batch_no::BIGINT AS batch_no, topic, part_id, min(msg_offset) AS from_offset,
             max(msg_offset) + 1 AS until_offset FROM s GROUP BY ALL)
SELECT *, string_agg(part_id || ':' || from_offset, ',' ORDER BY part_id)
            OVER (PARTITION BY batch_no, topic) AS offsets_text
FROM r
