-- Rows of each change log and load day, and those left when older versions from before 2020-08-01 are dropped.
WITH originals AS (SELECT 'customer_order_log' AS table_name, dt, count(*) AS n FROM customer_order_log GROUP BY dt
  UNION ALL SELECT 'order_item_log' AS table_name, dt, count(*) AS n FROM order_item_log GROUP BY dt
  UNION ALL SELECT 'purchase_order_log' AS table_name, dt, count(*) AS n FROM purchase_order_log GROUP BY dt
  UNION ALL SELECT 'purchase_item_log' AS table_name, dt, count(*) AS n FROM purchase_item_log GROUP BY dt
  UNION ALL SELECT 'bonus_point_log' AS table_name, dt, count(*) AS n FROM bonus_point_log GROUP BY dt),
kept AS (SELECT 'customer_order_log' AS table_name, dt FROM (SELECT DISTINCT * FROM customer_order_log WHERE dt >= DATE '2020-08-01')
  UNION ALL SELECT 'order_item_log' AS table_name, dt FROM (SELECT DISTINCT * FROM order_item_log WHERE dt >= DATE '2020-08-01')
  UNION ALL SELECT 'purchase_order_log' AS table_name, dt FROM (SELECT DISTINCT * FROM purchase_order_log WHERE dt >= DATE '2020-08-01')
  UNION ALL SELECT 'purchase_item_log' AS table_name, dt FROM (SELECT DISTINCT * FROM purchase_item_log WHERE dt >= DATE '2020-08-01')
  UNION ALL SELECT 'bonus_point_log' AS table_name, dt FROM (SELECT DISTINCT * FROM bonus_point_log WHERE dt >= DATE '2020-08-01')
  UNION ALL SELECT 'customer_order_log' AS table_name, dt FROM (SELECT id, dt, row_number() OVER (PARTITION BY id
    ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST) AS place FROM customer_order_log WHERE dt < DATE '2020-08-01') WHERE place = 1
  UNION ALL SELECT 'order_item_log' AS table_name, dt FROM (SELECT id, dt, row_number() OVER (PARTITION BY id
    ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST) AS place FROM order_item_log WHERE dt < DATE '2020-08-01') WHERE place = 1
  UNION ALL SELECT 'purchase_order_log' AS table_name, dt FROM (SELECT id, dt, row_number() OVER (PARTITION BY id
    ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST) AS place FROM purchase_order_log WHERE dt < DATE '2020-08-01') WHERE place = 1
  UNION ALL SELECT 'purchase_item_log' AS table_name, dt FROM (SELECT id, dt, row_number() OVER (PARTITION BY id
    ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST) AS place FROM purchase_item_log WHERE dt < DATE '2020-08-01') WHERE place = 1
  UNION ALL SELECT 'bonus_point_log' AS table_name, dt FROM (SELECT id, dt, row_number() OVER (PARTITION BY id
    ORDER BY order_create_time NULLS FIRST, modified_date NULLS FIRST, dt NULLS FIRST) AS place FROM bonus_point_log WHERE dt < DATE '2020-08-01') WHERE place = 1),
remaining AS (SELECT table_name, dt, count(*) AS n FROM kept GROUP BY table_name, dt)
SELECT o.table_name, o.dt, o.n AS rows_before, coalesce(r.n, 0) AS rows_after
FROM originals o LEFT JOIN remaining r ON o.table_name = r.table_name AND o.dt = r.dt
