-- Per-SKU summary for the 2021-09-01 snapshot: attributes, first and last order day, lifetime sales.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
snap AS (SELECT article_number, max(launch_time) AS launch_time, max(item_status) AS item_status
         FROM sku_info_daily WHERE dt = DATE '2021-09-01' GROUP BY article_number),
dates AS (SELECT l.article_number, min(CAST(o.created_date AS DATE)) AS first_order_date,
                 max(CAST(o.created_date AS DATE)) AS order_date_last
          FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
          WHERE l.article_number IS NOT NULL AND o.created_date IS NOT NULL GROUP BY 1),
totals AS (SELECT l.article_number, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
                  sum(l.grossprofit) AS total_grossprofit
           FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
           WHERE o.order_status IN ('PAID', 'SHIPPED', 'DELIVERED') AND l.article_number IS NOT NULL GROUP BY 1)
SELECT s.article_number, s.launch_time, s.item_status, d.first_order_date, d.order_date_last,
       t.total_quantity, t.total_grossprofit
FROM snap s LEFT JOIN dates d USING (article_number) LEFT JOIN totals t USING (article_number)
