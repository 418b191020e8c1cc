-- Messages landed by one ingest of audit_copy at run time 2025-03-29 00:00 UTC.
WITH m AS (SELECT DISTINCT * FROM messages),
b AS (SELECT topic, part_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset FROM m GROUP BY ALL),
s AS (SELECT topic, part_id, max_by(until_offset, commit_seq) AS saved FROM offset_ledger
      WHERE consumer = 'audit_copy' AND state = 'committed' GROUP BY ALL),
rg AS (SELECT b.topic, b.part_id, coalesce(s.saved, b.first_offset) AS f, b.end_offset AS u
       FROM b LEFT JOIN s USING (topic, part_id)),
n AS (SELECT m.* FROM m JOIN rg ON m.topic = rg.topic AND m.part_id = rg.part_id
      AND m.msg_offset >= rg.f AND m.msg_offset < rg.u),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM n),
c AS (SELECT *, CASE WHEN msg_key IS NULL THEN 'null_key'
                     WHEN position('_' IN ck) = 0 OR split_part(ck, '_', 1) = '' OR split_part(ck, '_', 2) = '' THEN 'bad_key'
                     WHEN payload IS NULL THEN 'null_payload' END AS reason,
             split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name FROM k)
SELECT source_system, table_name, topic, part_id, msg_offset, payload, '202503290000' AS batch_ts,
       (SELECT max(commit_seq) + 1 FROM offset_ledger WHERE consumer = 'audit_copy')::BIGINT AS batch_id
FROM c WHERE reason IS NULL
