-- One row per consumer run with a committed row.
WITH d AS (SELECT DISTINCT * FROM offset_ledger),
c AS (SELECT * FROM d WHERE state = 'committed'),
cov AS (SELECT consumer, commit_seq, count(DISTINCT (topic, part_id)) AS n_partitions,
               sum(until_offset - from_offset)::BIGINT AS offsets_covered
        FROM (SELECT DISTINCT consumer, commit_seq, topic, part_id, from_offset, until_offset FROM c) x
        GROUP BY consumer, commit_seq),
st AS (SELECT consumer, commit_seq, min(batch_ts) AS batch_ts, max(recorded_at) AS committed_at
       FROM c GROUP BY consumer, commit_seq),
pl AS (SELECT consumer, commit_seq, min(recorded_at) AS planned_at FROM d WHERE state = 'planned'
       GROUP BY consumer, commit_seq)
SELECT st.consumer, st.commit_seq, st.batch_ts, cov.n_partitions, cov.offsets_covered, pl.planned_at,
       st.committed_at,
       floor((epoch_us(st.committed_at) - epoch_us(pl.planned_at)) / 1000000)::BIGINT AS latency_s
FROM st JOIN cov USING (consumer, commit_seq) LEFT JOIN pl USING (consumer, commit_seq)
