-- Everything from the start of replay_probe's last committed batch, per partition.
WITH b AS (SELECT topic, part_id, min(msg_offset) AS first_offset FROM messages GROUP BY ALL),
s AS (SELECT topic, part_id, max_by(from_offset, commit_seq) AS f FROM offset_ledger
      WHERE consumer = 'replay_probe' AND state = 'committed' GROUP BY ALL),
st AS (SELECT b.topic, b.part_id, coalesce(s.f, b.first_offset) AS f FROM b LEFT JOIN s USING (topic, part_id))
SELECT DISTINCT m.topic, m.part_id, m.msg_offset, m.msg_key, m.payload
FROM messages m JOIN st ON m.topic = st.topic AND m.part_id = st.part_id AND m.msg_offset >= st.f
