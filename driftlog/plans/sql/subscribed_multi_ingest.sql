-- Landed and rejected counts per configured consumer and subscribed topic after one ingest each.
WITH subs AS (SELECT consumer, trim(unnest(string_split(topic_list, ',')), ' ') AS topic FROM subscriptions
              WHERE landing_root IS NOT NULL),
ct AS (SELECT DISTINCT consumer, topic FROM subs WHERE topic <> ''),
m AS (SELECT DISTINCT * FROM messages),
b AS (SELECT topic, part_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset FROM m GROUP BY ALL),
s AS (SELECT consumer, topic, part_id, max_by(until_offset, commit_seq) AS saved FROM offset_ledger
      WHERE state = 'committed' GROUP BY ALL),
rg AS (SELECT ct.consumer, b.topic, b.part_id, s.saved, coalesce(s.saved, b.first_offset) AS f, b.end_offset AS u
       FROM ct JOIN b ON b.topic = ct.topic
       LEFT JOIN s ON s.consumer = ct.consumer AND s.topic = b.topic AND s.part_id = b.part_id),
blocked AS (SELECT DISTINCT consumer FROM rg WHERE saved > u),
k AS (SELECT m.*, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
c AS (SELECT *, msg_key IS NOT NULL AND position('_' IN ck) > 0 AND split_part(ck, '_', 1) <> ''
                AND split_part(ck, '_', 2) <> '' AND payload IS NOT NULL AS landable FROM k),
n AS (SELECT rg.consumer, rg.topic, count(*) FILTER (WHERE c.landable) AS n_landed,
             count(*) FILTER (WHERE NOT c.landable) AS n_rejected
      FROM rg JOIN c ON c.topic = rg.topic AND c.part_id = rg.part_id AND c.msg_offset >= rg.f AND c.msg_offset < rg.u
      WHERE rg.consumer NOT IN (SELECT consumer FROM blocked)
      GROUP BY rg.consumer, rg.topic)
SELECT ct.consumer, ct.topic, ct.topic IN (SELECT topic FROM messages) AS known,
       coalesce(n.n_landed, 0)::BIGINT AS n_landed, coalesce(n.n_rejected, 0)::BIGINT AS n_rejected
FROM ct LEFT JOIN n USING (consumer, topic)
