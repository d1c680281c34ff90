-- SKUs last ordered after 2020-09-01.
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
SELECT article_number, order_date_last FROM last_order WHERE order_date_last > DATE '2020-09-01'
