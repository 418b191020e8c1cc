-- Most recent committed position per consumer and partition.
SELECT consumer, topic, part_id,
       max_by(until_offset, commit_seq) AS resume_offset,
       max(commit_seq) AS last_commit_seq
FROM offset_ledger
WHERE state = 'committed'
GROUP BY consumer, topic, part_id
