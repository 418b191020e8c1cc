-- Routes with at least 5% of routable messages.
WITH m AS (SELECT DISTINCT * FROM messages),
k AS (SELECT *, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM m),
r AS (SELECT *, split_part(ck, '_', 1) AS source_system, split_part(ck, '_', 2) AS table_name FROM k
      WHERE msg_key IS NOT NULL AND position('_' IN ck) > 0
        AND split_part(ck, '_', 1) <> '' AND split_part(ck, '_', 2) <> '')
, g AS (SELECT source_system, table_name, count(*) AS n_messages,
               count(DISTINCT (topic, part_id)) AS n_partitions FROM r GROUP BY ALL)
SELECT source_system, table_name, n_messages::BIGINT AS n_messages,
       n_messages / (SELECT sum(n_messages) FROM g) AS share, n_partitions::BIGINT AS n_partitions,
       ceil(n_messages / 20000)::BIGINT AS suggested_files
FROM g WHERE n_messages / (SELECT sum(n_messages) FROM g) >= 0.05
