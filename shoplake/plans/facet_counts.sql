-- The 10 brands with the most distinct SKUs in the 2021-09-01 snapshot, ties by brand.
SELECT brand, count(DISTINCT article_number) AS skus
FROM sku_info_daily WHERE dt = DATE '2021-09-01' AND brand IS NOT NULL
GROUP BY brand ORDER BY skus DESC, brand ASC LIMIT 10
