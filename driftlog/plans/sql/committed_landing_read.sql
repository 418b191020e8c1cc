-- Lines of audit_copy's two committed capped runs (200 offsets each) at 2025-03-29 00:00 and 00:01 UTC.
WITH m AS (SELECT DISTINCT * FROM messages),
b AS (SELECT topic, part_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset FROM m GROUP BY ALL),
s AS (SELECT topic, part_id, max_by(until_offset, commit_seq) AS saved FROM offset_ledger
      WHERE consumer = 'audit_copy' AND state = 'committed' GROUP BY ALL),
seq AS (SELECT max(commit_seq) AS last FROM offset_ledger WHERE consumer = 'audit_copy'),
rg AS (SELECT b.topic, b.part_id, coalesce(s.saved, b.first_offset) AS f, b.end_offset AS u
       FROM b LEFT JOIN s USING (topic, part_id)),
runs AS (SELECT topic, part_id, r AS run, f + r * 200 AS lo, least(u, f + (r + 1) * 200) AS hi
         FROM rg, range(2) t(r) WHERE f + r * 200 < u),
k AS (SELECT m.*, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
ok AS (SELECT * FROM k WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0 AND split_part(ck, '_', 1) <> ''
       AND split_part(ck, '_', 2) <> '' AND payload IS NOT NULL),
landed AS (SELECT split_part(ok.ck, '_', 1) AS source_system, split_part(ok.ck, '_', 2) AS table_name,
                  CASE WHEN runs.run = 0 THEN '202503290000' ELSE '202503290001' END AS batch_ts,
                  ((SELECT last FROM seq) + 1 + runs.run)::BIGINT AS batch_id, ok.payload
           FROM ok JOIN runs ON ok.topic = runs.topic AND ok.part_id = runs.part_id
            AND ok.msg_offset >= runs.lo AND ok.msg_offset < runs.hi)
SELECT source_system, table_name, batch_ts, batch_id, unnest(string_split(payload, chr(10))) AS payload FROM landed
