-- Spread of messages over each topic's partitions, with each partition's top key.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_key FROM messages),
kc AS (SELECT topic, part_id, msg_key, count(*) AS c FROM m GROUP BY ALL),
top AS (SELECT topic, part_id, msg_key AS top_key, c AS top_c FROM kc
        QUALIFY row_number() OVER (PARTITION BY topic, part_id ORDER BY c DESC, msg_key ASC NULLS LAST) = 1),
p AS (SELECT topic, part_id, count(*) AS n FROM m GROUP BY ALL)
SELECT p.topic, p.part_id, p.n::BIGINT AS n_messages,
       p.n / sum(p.n) OVER (PARTITION BY p.topic) AS share,
       p.n / (sum(p.n) OVER (PARTITION BY p.topic) / count(*) OVER (PARTITION BY p.topic)) AS ratio_to_mean,
       top.top_key, top.top_c / p.n AS top_key_share
FROM p JOIN top USING (topic, part_id)
