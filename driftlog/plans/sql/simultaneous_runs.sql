-- One batch for each route, with a line feed after each payload and those inside payloads.
WITH k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM (SELECT DISTINCT * FROM messages) WHERE payload IS NOT NULL)
SELECT split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name, 1::BIGINT AS n_batches,
       sum(1 + length(payload) - length(replace(payload, chr(10), '')))::BIGINT AS n_lines
FROM k WHERE split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '' GROUP BY ALL
