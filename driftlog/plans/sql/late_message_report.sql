-- Messages earlier than the latest time of any earlier offset in their partition.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_ts FROM messages WHERE msg_ts IS NOT NULL),
w AS (SELECT *, max(msg_ts) OVER (PARTITION BY topic, part_id ORDER BY msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM m)
SELECT topic, part_id, msg_offset, msg_ts,
       floor((epoch_us(prev_max) - epoch_us(msg_ts)) / 1000000)::BIGINT AS lag_s
FROM w WHERE msg_ts < prev_max
