-- First and last times and offsets per partition.
WITH m AS (SELECT DISTINCT * FROM messages)
SELECT topic, part_id, min(msg_ts) AS min_ts, max(msg_ts) AS max_ts, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (WHERE msg_ts IS NULL)::BIGINT AS n_null_ts,
       count(*) FILTER (WHERE ts_type = 1)::BIGINT AS n_append_time
FROM m GROUP BY topic, part_id
