-- Every distinct ledger row once.
SELECT DISTINCT * FROM offset_ledger
