-- Payload shapes per route.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
r AS (SELECT *, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name FROM k
      WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0
        AND split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '')
SELECT source_system, table_name, count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE payload IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE payload = '')::BIGINT AS n_empty,
       count(*) FILTER (WHERE contains(payload, chr(10)))::BIGINT AS n_multiline,
       count(*) FILTER (WHERE contains(payload, chr(13)))::BIGINT AS n_carriage,
       count(*) FILTER (WHERE regexp_matches(payload, '[^\x00-\x7F]'))::BIGINT AS n_non_ascii,
       max(length(payload))::INTEGER AS max_chars,
       count(*) FILTER (WHERE length(payload) > 4096)::BIGINT AS n_long
FROM r GROUP BY ALL
