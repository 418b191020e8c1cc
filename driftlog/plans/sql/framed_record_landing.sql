-- Framed records (zero byte, big-endian schema id, body) of routable keys; FF is never valid UTF-8.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_key, payload FROM blob_messages),
u AS (SELECT *, decode(unhex(regexp_replace(hex(msg_key), '((?:..)*?)FF', '\1EFBFBD', 'g'))) AS key_text FROM m),
k AS (SELECT *, replace(replace(key_text, '"', ''), '''', '') AS ck FROM u
      WHERE octet_length(payload) >= 5 AND hex(payload)[1:2] = '00')
SELECT split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name,
       ('0x' || hex(payload)[3:10])::BIGINT AS schema_id, topic, part_id, msg_offset, unhex(hex(payload)[11:]) AS body
FROM k WHERE split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> ''
