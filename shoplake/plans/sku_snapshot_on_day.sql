-- Distinct snapshot rows of 2021-09-01.
SELECT DISTINCT * FROM sku_info_daily WHERE dt = DATE '2021-09-01'
