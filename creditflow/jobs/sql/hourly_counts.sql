-- Rows per hour of the wall-clock event time.
SELECT CAST(hour(et) AS INTEGER) AS hour, count(*) AS n
FROM (SELECT CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND NOT starts_with(TransactionStartTime, '0000') THEN TRY_CAST(regexp_extract(TransactionStartTime, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) || ' ' || regexp_extract(TransactionStartTime, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 2) AS TIMESTAMP) END AS et FROM transactions) WHERE et IS NOT NULL GROUP BY 1
