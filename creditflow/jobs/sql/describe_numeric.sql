-- Summary statistics of each numeric column, exact interpolated quartiles.
WITH long AS (
  SELECT 'Amount' AS column_name, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS v FROM transactions
  UNION ALL SELECT 'Value', CAST(Value AS DOUBLE) FROM transactions
  UNION ALL SELECT 'PricingStrategy', CAST(PricingStrategy AS DOUBLE) FROM transactions
  UNION ALL SELECT 'FraudResult', CAST(FraudResult AS DOUBLE) FROM transactions)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY column_name
