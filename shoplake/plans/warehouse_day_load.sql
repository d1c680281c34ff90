WITH orders AS (
  SELECT id, created_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_date DESC, dt DESC, platform DESC NULLS LAST,
      order_status DESC NULLS LAST, created_date DESC NULLS LAST) AS place
    FROM customer_order_log WHERE dt <= DATE '2021-09-01') WHERE place = 1),
lines AS (
  SELECT customer_order_id, article_number FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_date DESC, dt DESC, customer_order_id DESC,
      article_number DESC NULLS LAST, listing_id DESC NULLS LAST, quantity DESC NULLS LAST,
      grossprofit DESC NULLS LAST) AS place
    FROM order_item_log WHERE dt <= DATE '2021-09-01') WHERE place = 1)
SELECT article_number, CAST(max(created_date) AS DATE) AS order_date_last
FROM lines JOIN orders ON orders.id = lines.customer_order_id
WHERE article_number IS NOT NULL AND created_date IS NOT NULL
GROUP BY article_number
