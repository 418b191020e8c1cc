-- The last change of every row of the cdc.core tables, unless it deletes the row.
WITH k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM (SELECT DISTINCT * FROM messages)
           WHERE topic = 'cdc.core' AND json_valid(payload)),
c AS (SELECT *, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name, payload ->> '$.op' AS op,
             ((payload ->> '$.id')::BIGINT % 1000 + 1000) % 1000 AS row_id
      FROM k WHERE json_type(payload) = 'OBJECT' AND json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')),
n AS (SELECT *, row_number() OVER (PARTITION BY source_system, table_name, part_id, row_id ORDER BY msg_offset DESC) AS back
      FROM c WHERE op IN ('c', 'r', 'u', 'd') AND source_system <> '' AND table_name <> '')
SELECT source_system, table_name, part_id, row_id, msg_offset, payload FROM n WHERE back = 1 AND op <> 'd'
