-- Messages and payload bytes per route and UTC day.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
r AS (SELECT *, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name FROM k
      WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0
        AND split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '')
SELECT source_system, table_name, CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS n_messages,
       coalesce(sum(octet_length(encode(payload))), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (WHERE payload IS NULL)::BIGINT AS n_null_payloads
FROM r GROUP BY ALL
