-- Saved positions against the broker's latest snapshot.
WITH snap AS (SELECT topic, part_id, max_by(earliest_offset, observed_at) AS earliest_offset,
                     max_by(latest_offset, observed_at) AS latest_offset
              FROM partition_meta GROUP BY topic, part_id),
s AS (SELECT consumer, topic, part_id, max_by(until_offset, commit_seq) AS saved_offset
      FROM offset_ledger WHERE state = 'committed' GROUP BY consumer, topic, part_id)
SELECT s.consumer, s.topic, s.part_id, s.saved_offset, snap.earliest_offset, snap.latest_offset,
       snap.latest_offset - s.saved_offset AS lag,
       CASE WHEN s.saved_offset > snap.latest_offset THEN 'ahead'
            WHEN s.saved_offset < snap.earliest_offset THEN 'expired' ELSE 'ok' END AS status
FROM s JOIN snap USING (topic, part_id)
