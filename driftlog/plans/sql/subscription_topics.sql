-- Clean, de-duplicated subscribed topics with their first-seen rank.
WITH e AS (SELECT consumer, trim(unnest(string_split(topic_list, ',')), ' ') AS topic,
                  generate_subscripts(string_split(topic_list, ','), 1) AS i
           FROM subscriptions),
f AS (SELECT consumer, topic, min(i) AS i FROM e WHERE topic <> '' GROUP BY ALL)
SELECT consumer, topic, row_number() OVER (PARTITION BY consumer ORDER BY i)::INTEGER AS pos FROM f
