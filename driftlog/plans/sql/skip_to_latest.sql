-- Rows appended when audit_copy skips to the end of cdc.retail.
SELECT 'audit_copy' AS consumer, topic, part_id, max(msg_offset) + 1 AS from_offset,
       max(msg_offset) + 1 AS until_offset, 'committed' AS state
FROM messages WHERE topic = 'cdc.retail' GROUP BY topic, part_id
