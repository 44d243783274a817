-- Rows per fraud class and their share of rows with a class.
SELECT FraudResult, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM transactions WHERE FraudResult IS NOT NULL GROUP BY FraudResult
