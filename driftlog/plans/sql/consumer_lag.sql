-- Lag per consumer and topic in offsets and real messages.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset FROM messages),
b AS (SELECT topic, part_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
      FROM m GROUP BY topic, part_id),
s AS (SELECT consumer, topic, part_id, max_by(until_offset, commit_seq) AS saved
      FROM offset_ledger WHERE state = 'committed' GROUP BY consumer, topic, part_id),
c AS (SELECT DISTINCT consumer FROM offset_ledger),
r AS (SELECT c.consumer, b.topic, b.part_id, s.saved, coalesce(s.saved, b.first_offset) AS f,
             b.end_offset AS u
      FROM c CROSS JOIN b
      LEFT JOIN s ON s.consumer = c.consumer AND s.topic = b.topic AND s.part_id = b.part_id)
SELECT consumer, topic,
       sum(greatest(u - f, 0))::BIGINT AS lag_offsets,
       sum((SELECT count(*) FROM m WHERE m.topic = r.topic AND m.part_id = r.part_id
              AND m.msg_offset >= r.f AND m.msg_offset < r.u))::BIGINT AS lag_messages,
       count(*) FILTER (WHERE f < u)::BIGINT AS n_partitions_behind,
       count(*) FILTER (WHERE saved > u)::BIGINT AS n_partitions_ahead
FROM r GROUP BY consumer, topic
