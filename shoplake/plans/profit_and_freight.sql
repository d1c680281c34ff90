-- Profit and freight shares per SKU for orders whose first version since 2020-09-01 is PAID, SHIPPED or DELIVERED.
WITH shares AS (SELECT * FROM bonus_point_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY order_create_time ASC NULLS FIRST,
      modified_date ASC NULLS FIRST, dt ASC NULLS FIRST, customer_order_id ASC NULLS FIRST,
      article_number ASC NULLS FIRST, profit ASC NULLS FIRST, weight_share_in_order ASC NULLS FIRST) = 1),
first_orders AS (SELECT * FROM customer_order_log WHERE dt >= DATE '2020-09-01'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date ASC NULLS FIRST, dt ASC NULLS FIRST,
      platform ASC NULLS FIRST, order_status ASC NULLS FIRST, created_date ASC NULLS FIRST) = 1)
SELECT s.article_number, sum(s.profit) AS profit, sum(s.weight_share_in_order) AS freight
FROM shares s
WHERE s.weight_share_in_order IS NOT NULL AND s.article_number IS NOT NULL
  AND s.customer_order_id IN (SELECT id FROM first_orders WHERE order_status IN ('PAID', 'SHIPPED', 'DELIVERED'))
GROUP BY s.article_number
