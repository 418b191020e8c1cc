-- Messages between each consumer's saved position and the earliest offset the broker still holds.
WITH m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT consumer, topic, part_id, max_by(until_offset, commit_seq) AS saved FROM offset_ledger WHERE state = 'committed' GROUP BY ALL),
b AS (SELECT DISTINCT topic, part_id, earliest_offset FROM broker_bounds),
k AS (SELECT s.consumer, m.*, replace(replace(msg_key, '"', ''), '''', '') AS ck
      FROM m JOIN s USING (topic, part_id) JOIN b USING (topic, part_id)
      WHERE msg_offset >= saved AND msg_offset < earliest_offset AND payload IS NOT NULL)
SELECT consumer, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name, topic, part_id, msg_offset, payload
FROM k WHERE split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> ''
