-- Lines of '(key,value)' records of ops.audit read back split at line feeds.
WITH l AS (SELECT unnest(string_split('(' || coalesce(msg_key, 'null') || ',' || payload || ')', chr(10))) AS line
           FROM messages WHERE topic = 'ops.audit' AND payload IS NOT NULL)
SELECT line, count(*)::BIGINT AS n FROM l GROUP BY line
