-- Real message count beside first and end offsets.
SELECT topic, part_id, count(DISTINCT msg_offset)::BIGINT AS n_messages, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS end_offset,
       (max(msg_offset) + 1 - min(msg_offset) - count(DISTINCT msg_offset))::BIGINT AS n_missing
FROM messages GROUP BY topic, part_id
