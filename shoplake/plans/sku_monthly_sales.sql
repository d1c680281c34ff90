-- Units, gross profit, distinct orders and lines per SKU and order month, orders PAID, SHIPPED or DELIVERED.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1)
SELECT l.article_number, CAST(date_trunc('month', o.created_date) AS DATE) AS month,
       CAST(sum(l.quantity) AS BIGINT) AS quantity, sum(l.grossprofit) AS grossprofit,
       count(DISTINCT l.customer_order_id) AS orders, count(*) AS lines
FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
WHERE o.order_status IN ('PAID', 'SHIPPED', 'DELIVERED') AND o.created_date IS NOT NULL AND l.article_number IS NOT NULL
GROUP BY 1, 2
