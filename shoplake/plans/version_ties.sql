-- Ids whose newest modified_date is held by two or more distinct rows, with the winning row's dt.
SELECT 'customer_order_log' AS table_name, n.id, n.modified_date, n.tied_rows, w.dt AS winner_dt
FROM (SELECT d.id, d.modified_date, count(*) AS tied_rows
      FROM (SELECT DISTINCT * FROM customer_order_log) d
      JOIN (SELECT id, max(modified_date) AS m FROM customer_order_log GROUP BY id) p ON p.id = d.id AND d.modified_date = p.m
      GROUP BY d.id, d.modified_date HAVING count(*) >= 2) n
JOIN (SELECT id, dt FROM customer_order_log
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST, platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1) w
  ON w.id = n.id
UNION ALL
SELECT 'order_item_log' AS table_name, n.id, n.modified_date, n.tied_rows, w.dt AS winner_dt
FROM (SELECT d.id, d.modified_date, count(*) AS tied_rows
      FROM (SELECT DISTINCT * FROM order_item_log) d
      JOIN (SELECT id, max(modified_date) AS m FROM order_item_log GROUP BY id) p ON p.id = d.id AND d.modified_date = p.m
      GROUP BY d.id, d.modified_date HAVING count(*) >= 2) n
JOIN (SELECT id, dt FROM order_item_log
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST, customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST, quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1) w
  ON w.id = n.id
UNION ALL
SELECT 'purchase_order_log' AS table_name, n.id, n.modified_date, n.tied_rows, w.dt AS winner_dt
FROM (SELECT d.id, d.modified_date, count(*) AS tied_rows
      FROM (SELECT DISTINCT * FROM purchase_order_log) d
      JOIN (SELECT id, max(modified_date) AS m FROM purchase_order_log GROUP BY id) p ON p.id = d.id AND d.modified_date = p.m
      GROUP BY d.id, d.modified_date HAVING count(*) >= 2) n
JOIN (SELECT id, dt FROM purchase_order_log
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST, purchase_order_no DESC NULLS LAST, supplier_code DESC NULLS LAST, purchase_date DESC NULLS LAST) = 1) w
  ON w.id = n.id
UNION ALL
SELECT 'purchase_item_log' AS table_name, n.id, n.modified_date, n.tied_rows, w.dt AS winner_dt
FROM (SELECT d.id, d.modified_date, count(*) AS tied_rows
      FROM (SELECT DISTINCT * FROM purchase_item_log) d
      JOIN (SELECT id, max(modified_date) AS m FROM purchase_item_log GROUP BY id) p ON p.id = d.id AND d.modified_date = p.m
      GROUP BY d.id, d.modified_date HAVING count(*) >= 2) n
JOIN (SELECT id, dt FROM purchase_item_log
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST, purchase_order_no DESC NULLS LAST, article_number DESC NULLS LAST, quantity DESC NULLS LAST, unit_cost DESC NULLS LAST) = 1) w
  ON w.id = n.id
