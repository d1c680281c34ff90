-- Snapshot (dt, article_number) keys with two or more rows; conflict when the rows differ.
SELECT dt, article_number, count(*) AS rows, count(DISTINCT (article_number, sku_name, brand, category, launch_time, item_status, dt)) AS distinct_rows,
       count(DISTINCT (article_number, sku_name, brand, category, launch_time, item_status, dt)) > 1 AS conflict
FROM sku_info_daily GROUP BY dt, article_number HAVING count(*) >= 2
