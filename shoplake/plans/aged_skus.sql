-- SKUs of the 2021-09-01 snapshot launched before 2020-09-01.
SELECT DISTINCT article_number FROM sku_info_daily
WHERE dt = DATE '2021-09-01' AND launch_time < DATE '2020-09-01'
