-- Weight of evidence per category of four text features against the fraud flag, counts floored at 5.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY TransactionId ORDER BY received_at DESC) AS rn FROM transactions) WHERE rn = 1),
rows AS (SELECT * FROM latest WHERE FraudResult IS NOT NULL),
tot AS (SELECT count_if(FraudResult = 0) AS g, count_if(FraudResult = 1) AS b FROM rows),
long AS (
  SELECT 'ProductCategory' AS feature, ProductCategory AS category, FraudResult FROM rows
  UNION ALL SELECT 'ProviderId', ProviderId, FraudResult FROM rows
  UNION ALL SELECT 'ChannelId', ChannelId, FraudResult FROM rows
  UNION ALL SELECT 'ProductId', ProductId, FraudResult FROM rows),
c AS (SELECT feature, category,
             CASE WHEN category IS NULL THEN 0 ELSE count_if(FraudResult = 0) END AS n_good,
             CASE WHEN category IS NULL THEN 0 ELSE count_if(FraudResult = 1) END AS n_bad
      FROM long GROUP BY feature, category),
s AS (SELECT c.*, greatest(n_good, 5) / g AS gp, greatest(n_bad, 5) / b AS bp, g, b FROM c, tot)
SELECT feature, category, n_good, n_bad,
       CASE WHEN g = 0 OR b = 0 THEN 0.0 ELSE ln(gp / bp) END AS woe,
       CASE WHEN g = 0 OR b = 0 THEN 0.0 ELSE (gp - bp) * ln(gp / bp) END AS iv_part FROM s
