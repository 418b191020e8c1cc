-- Messages delivered more than once, and whether the copies agree.
SELECT topic, part_id, msg_offset, count(*)::BIGINT AS n_copies,
       count(DISTINCT (msg_key, payload, msg_ts, ts_type)) = 1 AS identical
FROM messages GROUP BY topic, part_id, msg_offset HAVING count(*) > 1
