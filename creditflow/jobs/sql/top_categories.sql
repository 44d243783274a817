-- The ten most frequent stored categories, ties by text.
SELECT CAST(row_number() OVER (ORDER BY n DESC, ProductCategory) AS INTEGER) AS rank, ProductCategory, n
FROM (SELECT ProductCategory, count(*) AS n FROM transactions WHERE ProductCategory IS NOT NULL GROUP BY 1)
ORDER BY n DESC, ProductCategory LIMIT 10
