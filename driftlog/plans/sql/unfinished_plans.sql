-- Planned ranges with no committed row of the same run and partition.
SELECT DISTINCT p.consumer, p.commit_seq, p.topic, p.part_id, p.from_offset, p.until_offset, p.batch_ts
FROM offset_ledger p
WHERE p.state = 'planned'
  AND NOT EXISTS (SELECT 1 FROM offset_ledger c WHERE c.state = 'committed' AND c.consumer = p.consumer
                  AND c.commit_seq = p.commit_seq AND c.topic = p.topic AND c.part_id = p.part_id)
