-- The trailing order counts of each day, every day counted on its own.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
pairs AS (SELECT DISTINCT l.listing_id, o.id, o.created_date
          FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
          WHERE l.listing_id IS NOT NULL AND o.created_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2021-06-01', TIMESTAMP '2021-09-01', INTERVAL 1 DAY)) AS TIMESTAMP) AS t)
SELECT CAST(t AS DATE) AS day, listing_id AS id,
       count(*) FILTER (WHERE created_date > t - INTERVAL 24 HOUR) AS order_24H_count,
       count(*) FILTER (WHERE created_date > t - INTERVAL 7 DAY) AS order_last_7d_count,
       count(*) FILTER (WHERE created_date > t - INTERVAL 14 DAY) AS order_last_14d_count,
       count(*) AS order_last_30d_count
FROM days JOIN pairs ON created_date > t - INTERVAL 30 DAY AND created_date <= t
GROUP BY t, listing_id
