-- Messages of one route and time window.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
r AS (SELECT *, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name FROM k
      WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0
        AND split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '')
SELECT topic, part_id, msg_offset, payload FROM r
WHERE source_system = 'core' AND table_name = 'payments' AND payload IS NOT NULL
  AND msg_ts >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND msg_ts < TIMESTAMPTZ '2025-03-12 00:00:00+00'
