-- First offset at or after 2025-03-15 00:00 UTC per partition.
SELECT topic, part_id, min(msg_offset) FILTER (WHERE msg_ts >= TIMESTAMPTZ '2025-03-15 00:00:00+00') AS offset_at
FROM messages GROUP BY topic, part_id
