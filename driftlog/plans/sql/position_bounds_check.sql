-- Saved positions past their partition's end, for topics present in the log.
WITH b AS (SELECT topic, part_id, max(msg_offset) + 1 AS end_offset FROM messages GROUP BY topic, part_id),
s AS (SELECT consumer, topic, part_id, max_by(until_offset, commit_seq) AS saved_offset
      FROM offset_ledger WHERE state = 'committed' GROUP BY consumer, topic, part_id)
SELECT s.consumer, s.topic, s.part_id, s.saved_offset, b.end_offset
FROM s LEFT JOIN b USING (topic, part_id)
WHERE s.topic IN (SELECT topic FROM messages)
  AND (b.end_offset IS NULL OR s.saved_offset > b.end_offset)
