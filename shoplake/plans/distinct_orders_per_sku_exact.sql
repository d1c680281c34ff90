-- Exact distinct orders per SKU over current order lines (the approximate job is checked against it).
WITH cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1)
SELECT article_number, count(DISTINCT customer_order_id) AS orders
FROM cur_lines WHERE article_number IS NOT NULL GROUP BY article_number
