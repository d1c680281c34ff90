-- SKUs with item status 1 in the 2021-09-01 snapshot.
SELECT DISTINCT article_number FROM sku_info_daily WHERE dt = DATE '2021-09-01' AND item_status = 1
