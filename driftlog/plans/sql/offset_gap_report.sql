-- Runs of missing offsets inside each partition's span.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset FROM messages),
w AS (SELECT *, lead(msg_offset) OVER (PARTITION BY topic, part_id ORDER BY msg_offset) AS nxt FROM m)
SELECT topic, part_id, msg_offset + 1 AS gap_from, nxt AS gap_until, nxt - msg_offset - 1 AS gap_size
FROM w WHERE nxt > msg_offset + 1
