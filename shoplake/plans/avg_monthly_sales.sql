-- Units per month over the 12 months before 2021-09-01, for orders currently PAID, SHIPPED or DELIVERED.
WITH o AS (SELECT * FROM customer_order_log WHERE dt >= DATE '2020-09-01'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
l AS (SELECT * FROM order_item_log WHERE dt >= DATE '2020-09-01'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1)
SELECT article_number, CAST(sum(quantity) AS DOUBLE) / 12 AS avg_monthly_sales
FROM l
WHERE article_number IS NOT NULL
  AND customer_order_id IN (SELECT id FROM o WHERE order_status IN ('PAID', 'SHIPPED', 'DELIVERED'))
GROUP BY article_number
