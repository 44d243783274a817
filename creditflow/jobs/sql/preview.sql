-- First five rows in arrival order.
SELECT * FROM transactions ORDER BY received_at, TransactionId LIMIT 5
