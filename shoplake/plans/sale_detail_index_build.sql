-- One row per current line of a dated order, with its order and its product of 2021-09-01.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
products AS (SELECT * FROM sku_info_daily WHERE dt = DATE '2021-09-01'
  QUALIFY row_number() OVER (PARTITION BY article_number ORDER BY sku_name DESC NULLS LAST, brand DESC NULLS LAST, category DESC NULLS LAST, launch_time DESC NULLS LAST, item_status DESC NULLS LAST) = 1)
SELECT l.id, CAST(o.created_date AS DATE) AS sale_date, l.customer_order_id, o.platform, o.order_status, l.article_number,
       l.listing_id, l.quantity, l.grossprofit, p.sku_name AS title, p.brand, p.category
FROM cur_lines l JOIN cur_orders o ON o.id = l.customer_order_id AND o.created_date IS NOT NULL
LEFT JOIN products p ON p.article_number = l.article_number
