-- Recency, frequency and monetary features per customer at snapshot 2025-07-01.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY TransactionId ORDER BY received_at DESC) AS rn FROM transactions) WHERE rn = 1),
rows AS (
  SELECT CustomerId, TransactionId,
         CAST(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS DECIMAL(18,2)) AS amt,
         FraudResult, CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND NOT starts_with(TransactionStartTime, '0000') THEN TRY_CAST(regexp_extract(TransactionStartTime, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) || ' ' || regexp_extract(TransactionStartTime, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 2) AS TIMESTAMP) END AS t
  FROM latest WHERE CustomerId IS NOT NULL),
agg AS (
  SELECT CustomerId, count(*) AS n, sum(amt) AS amt_sum, count(amt) AS amt_n,
         stddev_samp(CAST(amt AS DOUBLE)) AS amt_std, sum(FraudResult) AS fraud_sum,
         count(FraudResult) AS fraud_n, max(t) AS last_t
  FROM rows GROUP BY CustomerId),
rfm AS (
  SELECT *, CASE WHEN last_t IS NULL THEN NULL
                 ELSE greatest(0, date_sub('day', last_t, TIMESTAMP '2025-07-01 00:00:00')) END AS Recency,
         n AS Frequency, coalesce(CAST(amt_sum AS DOUBLE), 0.0) AS Monetary,
         CASE WHEN amt_n > 0 THEN CAST(CAST(amt_sum * 100 AS BIGINT) AS DOUBLE) / (100 * amt_n) END AS AvgAmount,
         coalesce(amt_std, 0.0) AS StdAmount
  FROM agg),
feat AS (
  SELECT *,
    CASE WHEN Monetary = -1 THEN '-inf'::DOUBLE WHEN Monetary > -1 THEN ln(1 + Monetary) END AS Monetary_log,
    ln(1 + Frequency) AS Frequency_log,
    CASE WHEN Recency IS NOT NULL THEN ln(1 + Recency) END AS Recency_log,
    Monetary / Frequency AS AvgTransactionValue
  FROM rfm)
SELECT CustomerId, CAST(Recency AS BIGINT) AS Recency, CAST(Frequency AS BIGINT) AS Frequency, Monetary, AvgAmount,
       StdAmount, Monetary_log, Frequency_log, Recency_log, AvgTransactionValue FROM feat
