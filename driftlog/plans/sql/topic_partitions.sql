-- Partitions in the log or in broker metadata.
WITH a AS (SELECT DISTINCT topic, part_id FROM messages), b AS (SELECT DISTINCT topic, part_id FROM partition_meta)
SELECT coalesce(a.topic, b.topic) AS topic, coalesce(a.part_id, b.part_id) AS part_id,
       a.topic IS NOT NULL AS in_log, b.topic IS NOT NULL AS in_meta
FROM a FULL JOIN b ON a.topic = b.topic AND a.part_id = b.part_id
