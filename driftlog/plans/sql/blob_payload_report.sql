-- Null, empty, framed, invalid-UTF-8 and size statistics of binary payloads per partition.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, payload FROM blob_messages)
SELECT topic, part_id, count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE payload IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE octet_length(payload) = 0)::BIGINT AS n_empty,
       count(*) FILTER (WHERE octet_length(payload) >= 5 AND hex(payload) LIKE '00%')::BIGINT AS n_framed,
       count(*) FILTER (WHERE payload IS NOT NULL AND try(decode(payload)) IS NULL)::BIGINT AS n_invalid_utf8,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS total_bytes,
       max(octet_length(payload))::INTEGER AS max_bytes
FROM m GROUP BY topic, part_id
