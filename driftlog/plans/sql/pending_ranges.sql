-- Ranges each consumer still has to ingest, with real message counts.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset FROM messages),
b AS (SELECT topic, part_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
      FROM m GROUP BY topic, part_id),
s AS (SELECT consumer, topic, part_id, max_by(until_offset, commit_seq) AS saved
      FROM offset_ledger WHERE state = 'committed' GROUP BY consumer, topic, part_id),
c AS (SELECT DISTINCT consumer FROM offset_ledger),
r AS (SELECT c.consumer, b.topic, b.part_id, coalesce(s.saved, b.first_offset) AS from_offset,
             b.end_offset AS until_offset
      FROM c CROSS JOIN b
      LEFT JOIN s ON s.consumer = c.consumer AND s.topic = b.topic AND s.part_id = b.part_id)
SELECT r.consumer, r.topic, r.part_id, r.from_offset, r.until_offset,
       (SELECT count(*) FROM m WHERE m.topic = r.topic AND m.part_id = r.part_id
          AND m.msg_offset >= r.from_offset AND m.msg_offset < r.until_offset)::BIGINT AS n_messages
FROM r WHERE r.from_offset < r.until_offset
