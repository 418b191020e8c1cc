-- Distinct raw keys, routes and unroutable keys per topic.
WITH k AS (SELECT DISTINCT topic, msg_key, replace(replace(msg_key, '"', ''), '''', '') AS ck FROM messages),
c AS (SELECT *, msg_key IS NOT NULL AND position('_' IN ck) > 0 AND split_part(ck, '_', 1) <> ''
                AND split_part(ck, '_', 2) <> '' AS ok FROM k)
SELECT topic, count(*)::BIGINT AS n_raw_keys,
       count(DISTINCT CASE WHEN ok THEN (split_part(ck, '_', 1), split_part(ck, '_', 2)) END)::BIGINT AS n_routes,
       count(*) FILTER (WHERE NOT ok OR msg_key IS NULL)::BIGINT AS n_unroutable_keys,
       count(*) = 1 AS single_key
FROM c GROUP BY topic
