-- Problems of each consumer's settings.
WITH e AS (SELECT consumer, trim(unnest(string_split(topic_list, ',')), ' ') AS topic FROM subscriptions),
t AS (SELECT DISTINCT consumer, topic FROM e WHERE topic <> ''),
known AS (SELECT DISTINCT topic FROM messages UNION SELECT DISTINCT topic FROM blob_messages),
agg AS (SELECT t.consumer, count(*) AS n_topics,
               list_sort(list(t.topic) FILTER (WHERE k.topic IS NULL)) AS unknown_topics
        FROM t LEFT JOIN known k ON k.topic = t.topic GROUP BY t.consumer),
j AS (SELECT s.consumer, coalesce(agg.n_topics, 0)::INTEGER AS n_topics,
             coalesce(agg.unknown_topics, []::VARCHAR[]) AS unknown_topics,
             (s.max_rate_per_partition * s.batch_interval_s)::INTEGER AS cap, s.landing_root
      FROM subscriptions s LEFT JOIN agg USING (consumer))
SELECT consumer, n_topics, unknown_topics, cap,
       CASE WHEN n_topics = 0 THEN 'no_topics' WHEN len(unknown_topics) > 0 THEN 'unknown_topic'
            WHEN cap IS NULL THEN 'no_cap' WHEN landing_root IS NULL THEN 'no_root' END AS problem
FROM j
