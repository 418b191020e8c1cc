-- Current position per consumer and partition after applying all commits in order.
WITH c AS (SELECT * FROM offset_ledger WHERE state = 'committed')
SELECT consumer, topic, part_id, until_offset AS position, commit_seq, recorded_at
FROM c QUALIFY row_number() OVER (PARTITION BY consumer, topic, part_id
                                  ORDER BY commit_seq DESC, recorded_at ASC) = 1
