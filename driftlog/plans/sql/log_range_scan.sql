-- Messages of the ranges committed by audit_copy's commit 3.
WITH r AS (SELECT DISTINCT topic, part_id, from_offset, until_offset FROM offset_ledger
           WHERE consumer = 'audit_copy' AND commit_seq = 3 AND state = 'committed')
SELECT DISTINCT m.topic, m.part_id, m.msg_offset, m.msg_key, m.payload, m.msg_ts
FROM messages m JOIN r ON m.topic = r.topic AND m.part_id = r.part_id
 AND m.msg_offset >= r.from_offset AND m.msg_offset < r.until_offset
