-- Rule rows created or updated on 2021-09-01.
SELECT * FROM sku_rule
WHERE CAST(create_at AS DATE) = DATE '2021-09-01' OR CAST(update_at AS DATE) = DATE '2021-09-01'
