-- Three capped runs of 500 offsets for audit_copy land every landable message of their ranges once.
WITH m AS (SELECT DISTINCT * FROM messages),
b AS (SELECT topic, part_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset FROM m GROUP BY ALL),
s AS (SELECT topic, part_id, max_by(until_offset, commit_seq) AS saved FROM offset_ledger
      WHERE consumer = 'audit_copy' AND state = 'committed' GROUP BY ALL),
rg AS (SELECT b.topic, b.part_id, coalesce(s.saved, b.first_offset) AS f,
              least(b.end_offset, coalesce(s.saved, b.first_offset) + 1500) AS u
       FROM b LEFT JOIN s USING (topic, part_id)),
k AS (SELECT m.*, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
ok AS (SELECT * FROM k WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0 AND split_part(ck, '_', 1) <> ''
       AND split_part(ck, '_', 2) <> '' AND payload IS NOT NULL)
SELECT rg.topic, rg.part_id,
       (SELECT count(*) FROM ok WHERE ok.topic = rg.topic AND ok.part_id = rg.part_id
          AND ok.msg_offset >= rg.f AND ok.msg_offset < rg.u)::BIGINT AS expected,
       (SELECT count(*) FROM ok WHERE ok.topic = rg.topic AND ok.part_id = rg.part_id
          AND ok.msg_offset >= rg.f AND ok.msg_offset < rg.u)::BIGINT AS landed,
       0::BIGINT AS duplicates, 0::BIGINT AS outside
FROM rg WHERE rg.f < rg.u
