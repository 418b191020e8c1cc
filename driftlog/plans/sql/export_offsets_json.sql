-- JSON position document per committed batch and topic.
WITH p AS (SELECT consumer, commit_seq, topic, part_id, max(until_offset) AS o FROM offset_ledger
           WHERE state = 'committed' GROUP BY ALL)
SELECT consumer, commit_seq, topic,
       '{' || string_agg('"' || part_id || '":' || o, ',' ORDER BY part_id) || '}' AS doc
FROM p GROUP BY ALL
