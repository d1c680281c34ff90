-- Row, duplicate, id, late-load and tie counts of the five change logs.
SELECT 'customer_order_log' AS table_name,
       (SELECT count(*) FROM customer_order_log) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_order_log)) AS distinct_rows,
       (SELECT count(DISTINCT id) FROM customer_order_log) AS ids,
       (SELECT count(*) FROM customer_order_log WHERE dt > CAST(modified_date AS DATE)) AS late_rows,
       (SELECT count(*) FROM customer_order_log WHERE dt < CAST(modified_date AS DATE)) AS early_rows,
       (SELECT count(*) FROM (
          SELECT d.id FROM (SELECT DISTINCT * FROM customer_order_log) d
          JOIN (SELECT id, max(modified_date) AS pick FROM customer_order_log GROUP BY id) p ON p.id = d.id AND d.modified_date = p.pick
          GROUP BY d.id HAVING count(*) >= 2)) AS tied_ids
UNION ALL
SELECT 'order_item_log' AS table_name,
       (SELECT count(*) FROM order_item_log) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_item_log)) AS distinct_rows,
       (SELECT count(DISTINCT id) FROM order_item_log) AS ids,
       (SELECT count(*) FROM order_item_log WHERE dt > CAST(modified_date AS DATE)) AS late_rows,
       (SELECT count(*) FROM order_item_log WHERE dt < CAST(modified_date AS DATE)) AS early_rows,
       (SELECT count(*) FROM (
          SELECT d.id FROM (SELECT DISTINCT * FROM order_item_log) d
          JOIN (SELECT id, max(modified_date) AS pick FROM order_item_log GROUP BY id) p ON p.id = d.id AND d.modified_date = p.pick
          GROUP BY d.id HAVING count(*) >= 2)) AS tied_ids
UNION ALL
SELECT 'bonus_point_log' AS table_name,
       (SELECT count(*) FROM bonus_point_log) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bonus_point_log)) AS distinct_rows,
       (SELECT count(DISTINCT id) FROM bonus_point_log) AS ids,
       (SELECT count(*) FROM bonus_point_log WHERE dt > CAST(modified_date AS DATE)) AS late_rows,
       (SELECT count(*) FROM bonus_point_log WHERE dt < CAST(modified_date AS DATE)) AS early_rows,
       (SELECT count(*) FROM (
          SELECT d.id FROM (SELECT DISTINCT * FROM bonus_point_log) d
          JOIN (SELECT id, min(order_create_time) AS pick FROM bonus_point_log GROUP BY id) p ON p.id = d.id AND d.order_create_time = p.pick
          GROUP BY d.id HAVING count(*) >= 2)) AS tied_ids
UNION ALL
SELECT 'purchase_order_log' AS table_name,
       (SELECT count(*) FROM purchase_order_log) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_order_log)) AS distinct_rows,
       (SELECT count(DISTINCT id) FROM purchase_order_log) AS ids,
       (SELECT count(*) FROM purchase_order_log WHERE dt > CAST(modified_date AS DATE)) AS late_rows,
       (SELECT count(*) FROM purchase_order_log WHERE dt < CAST(modified_date AS DATE)) AS early_rows,
       (SELECT count(*) FROM (
          SELECT d.id FROM (SELECT DISTINCT * FROM purchase_order_log) d
          JOIN (SELECT id, max(modified_date) AS pick FROM purchase_order_log GROUP BY id) p ON p.id = d.id AND d.modified_date = p.pick
          GROUP BY d.id HAVING count(*) >= 2)) AS tied_ids
UNION ALL
SELECT 'purchase_item_log' AS table_name,
       (SELECT count(*) FROM purchase_item_log) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_item_log)) AS distinct_rows,
       (SELECT count(DISTINCT id) FROM purchase_item_log) AS ids,
       (SELECT count(*) FROM purchase_item_log WHERE dt > CAST(modified_date AS DATE)) AS late_rows,
       (SELECT count(*) FROM purchase_item_log WHERE dt < CAST(modified_date AS DATE)) AS early_rows,
       (SELECT count(*) FROM (
          SELECT d.id FROM (SELECT DISTINCT * FROM purchase_item_log) d
          JOIN (SELECT id, max(modified_date) AS pick FROM purchase_item_log GROUP BY id) p ON p.id = d.id AND d.modified_date = p.pick
          GROUP BY d.id HAVING count(*) >= 2)) AS tied_ids
