-- Runs with planned ranges that nothing committed since, and what repeating them lands.
WITH m AS (SELECT DISTINCT * FROM messages),
l AS (SELECT DISTINCT consumer, commit_seq, state, topic, part_id, from_offset, until_offset, batch_ts FROM offset_ledger
      WHERE (topic, part_id) IN (SELECT DISTINCT (topic, part_id) FROM m)),
p AS (SELECT *, NOT EXISTS (FROM l AS c WHERE c.state = 'committed' AND c.consumer = l.consumer AND c.topic = l.topic
                            AND c.part_id = l.part_id AND c.commit_seq >= l.commit_seq) AS was_open,
             EXISTS (FROM l AS c WHERE c.state = 'committed' AND c.consumer = l.consumer AND c.topic = l.topic
                     AND c.part_id = l.part_id AND c.commit_seq = l.commit_seq) AS own
      FROM l WHERE state = 'planned'),
r AS (SELECT * FROM p WHERE (was_open OR own) AND (consumer, commit_seq) IN (SELECT (consumer, commit_seq) FROM p WHERE was_open)),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
c AS (SELECT *, coalesce(payload IS NOT NULL AND split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '', false) AS lands FROM k)
SELECT r.consumer, r.commit_seq AS batch_id, r.batch_ts, r.topic, r.part_id, r.from_offset, r.until_offset, r.was_open,
       count(c.topic) FILTER (c.lands) AS n_landed, count(c.topic) FILTER (NOT c.lands) AS n_rejected
FROM r LEFT JOIN c ON c.topic = r.topic AND c.part_id = r.part_id AND c.msg_offset >= r.from_offset AND c.msg_offset < r.until_offset
GROUP BY ALL
