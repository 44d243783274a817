-- Current version of each transaction: the row received last.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY TransactionId ORDER BY received_at DESC) AS rn FROM transactions) WHERE rn = 1)
SELECT * FROM latest
