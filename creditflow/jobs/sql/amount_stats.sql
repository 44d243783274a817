-- Mean, median and bias-corrected skewness of the amounts.
WITH x AS (SELECT Amount AS v FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount))
SELECT avg(v) AS mean, median(v) AS median,
       CASE WHEN count(*) >= 3 AND stddev_pop(v) > 0 THEN skewness(v) END AS skewness FROM x
