-- Lines of cdc.retail's single-line payloads, every delivered copy included.
SELECT payload AS line, count(*)::BIGINT AS n FROM messages
WHERE topic = 'cdc.retail' AND payload IS NOT NULL AND NOT contains(payload, chr(10)) AND NOT contains(payload, chr(13))
GROUP BY payload
