-- Runs of successive snapshot days with equal attributes, found as the days that start one.
WITH days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS n FROM (SELECT DISTINCT dt FROM sku_info_daily)),
best AS (SELECT * FROM sku_info_daily
  QUALIFY row_number() OVER (PARTITION BY dt, article_number ORDER BY sku_name DESC NULLS LAST, brand DESC NULLS LAST, category DESC NULLS LAST, launch_time DESC NULLS LAST, item_status DESC NULLS LAST) = 1),
numbered AS (SELECT best.*, n FROM best JOIN days USING (dt)),
starts AS (SELECT a.*, NOT EXISTS (SELECT 1 FROM numbered b WHERE b.article_number = a.article_number AND b.n = a.n - 1
  AND b.sku_name IS NOT DISTINCT FROM a.sku_name AND b.brand IS NOT DISTINCT FROM a.brand AND b.category IS NOT DISTINCT FROM a.category AND b.launch_time IS NOT DISTINCT FROM a.launch_time AND b.item_status IS NOT DISTINCT FROM a.item_status) AS starts FROM numbered a),
periods AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY article_number ORDER BY n) AS period FROM starts)
SELECT article_number, min(dt) AS valid_from, max(dt) AS valid_to, max(dt) = (SELECT max(dt) FROM days) AS is_current,
       min(sku_name) AS sku_name, min(brand) AS brand, min(category) AS category, min(launch_time) AS launch_time, min(item_status) AS item_status
FROM periods GROUP BY article_number, period
