-- Gaps, rewinds and ok steps between consecutive commits per partition.
WITH c AS (SELECT DISTINCT ON (consumer, topic, part_id, commit_seq)
                  consumer, topic, part_id, commit_seq, from_offset, until_offset
           FROM offset_ledger WHERE state = 'committed'),
w AS (SELECT *, lag(until_offset) OVER (PARTITION BY consumer, topic, part_id ORDER BY commit_seq) AS prev_until FROM c)
SELECT consumer, topic, part_id, commit_seq, prev_until, from_offset, until_offset,
       CASE WHEN from_offset < prev_until THEN 'rewind' WHEN from_offset > prev_until THEN 'gap' ELSE 'ok' END AS kind
FROM w WHERE prev_until IS NOT NULL
