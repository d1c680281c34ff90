-- For each SKU and each other SKU in its orders: the number and share of orders with both.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
baskets AS (SELECT DISTINCT l.customer_order_id, l.article_number FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
  WHERE o.order_status IN ('PAID', 'SHIPPED', 'DELIVERED') AND o.created_date IS NOT NULL AND l.article_number IS NOT NULL),
sizes AS (SELECT article_number, count(*) AS orders FROM baskets GROUP BY article_number)
SELECT a.article_number, b.article_number AS other_article_number, count(*) AS orders_together, any_value(s.orders) AS orders,
       count(*) / any_value(s.orders) AS share
FROM baskets a JOIN baskets b ON a.customer_order_id = b.customer_order_id AND a.article_number <> b.article_number
JOIN sizes s ON s.article_number = a.article_number
GROUP BY 1, 2
