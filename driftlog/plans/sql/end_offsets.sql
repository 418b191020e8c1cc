-- Log-end offset of each partition with messages.
SELECT topic, part_id, max(msg_offset) + 1 AS end_offset FROM messages GROUP BY topic, part_id
