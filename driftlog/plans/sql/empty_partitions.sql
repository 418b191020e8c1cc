-- Broker partitions with no messages, and leaderless partitions.
WITH snap AS (SELECT topic, part_id,
                     max_by({'leader_id': leader_id, 'latest_offset': latest_offset}, observed_at) AS s
              FROM partition_meta GROUP BY topic, part_id),
n AS (SELECT topic, part_id, count(DISTINCT msg_offset) AS n FROM messages GROUP BY topic, part_id)
SELECT snap.topic, snap.part_id, coalesce(n.n, 0)::BIGINT AS n_messages, snap.s.leader_id AS leader_id,
       snap.s.latest_offset AS latest_offset, snap.s.leader_id IS NULL AS no_leader
FROM snap LEFT JOIN n USING (topic, part_id)
WHERE n.n IS NULL OR snap.s.leader_id IS NULL
