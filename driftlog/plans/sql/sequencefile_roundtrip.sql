-- Count of each non-null binary payload, every delivered copy included.
SELECT payload, count(*)::BIGINT AS n FROM blob_messages WHERE payload IS NOT NULL GROUP BY payload
