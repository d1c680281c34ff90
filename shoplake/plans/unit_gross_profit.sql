-- Gross profit per unit over the 6 months ending at each SKU's last order day.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
last_order AS (SELECT l.article_number, max(CAST(o.created_date AS DATE)) AS order_date_last
  FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
  WHERE l.article_number IS NOT NULL AND o.created_date IS NOT NULL
  GROUP BY l.article_number)
SELECT l.article_number, sum(l.grossprofit) AS gross_profit, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CASE WHEN sum(l.quantity) = 0 THEN NULL ELSE CAST(sum(l.grossprofit) AS DOUBLE) / sum(l.quantity) END
         AS unit_gross_profit
FROM cur_lines l
JOIN cur_orders o ON l.customer_order_id = o.id
JOIN last_order lo ON lo.article_number = l.article_number
WHERE o.order_status IN ('PAID', 'SHIPPED', 'DELIVERED')
  AND CAST(o.created_date AS DATE) BETWEEN CAST(lo.order_date_last - INTERVAL 6 MONTH AS DATE) AND lo.order_date_last
GROUP BY l.article_number
