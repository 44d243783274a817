-- 1 when the event date is a Saturday or Sunday (ISO day 6 or 7).
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY TransactionId ORDER BY received_at DESC) AS rn FROM transactions) WHERE rn = 1)
SELECT TransactionId, CAST(isodow(CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND NOT starts_with(TransactionStartTime, '0000') THEN TRY_CAST(regexp_extract(TransactionStartTime, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) || ' ' || regexp_extract(TransactionStartTime, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 2) AS TIMESTAMP) END) >= 6 AS INTEGER) AS IsWeekend FROM latest
