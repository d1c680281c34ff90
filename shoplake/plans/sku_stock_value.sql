-- Units bought, sold and left per SKU up to 2021-09-01, and the cost of the units bought last.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
cur_po AS (SELECT * FROM purchase_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      purchase_order_no DESC NULLS LAST, supplier_code DESC NULLS LAST, purchase_date DESC NULLS LAST) = 1),
cur_pi AS (SELECT * FROM purchase_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      purchase_order_no DESC NULLS LAST, article_number DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_cost DESC NULLS LAST) = 1),
dates AS (SELECT purchase_order_no, min(purchase_date) AS purchase_date FROM cur_po GROUP BY purchase_order_no),
bought AS (SELECT pi.article_number, pi.id, pi.quantity, coalesce(pi.unit_cost, 0) AS unit_cost, d.purchase_date
  FROM cur_pi pi JOIN dates d ON pi.purchase_order_no = d.purchase_order_no
  WHERE pi.quantity > 0 AND pi.article_number IS NOT NULL AND CAST(d.purchase_date AS DATE) <= DATE '2021-09-01'),
purchases AS (SELECT article_number, sum(quantity) AS purchased FROM bought GROUP BY article_number),
sales AS (SELECT l.article_number, sum(l.quantity) AS sold FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
  WHERE o.order_status IN ('PAID', 'SHIPPED', 'DELIVERED') AND CAST(o.created_date AS DATE) <= DATE '2021-09-01'
  GROUP BY l.article_number),
stock AS (SELECT p.article_number, purchased, greatest(coalesce(sold, 0), 0) AS sold,
    greatest(purchased - greatest(coalesce(sold, 0), 0), 0) AS in_stock
  FROM purchases p LEFT JOIN sales s ON p.article_number = s.article_number),
placed AS (SELECT b.*, s.in_stock, sum(quantity) OVER (PARTITION BY b.article_number
    ORDER BY purchase_date DESC, id DESC ROWS UNBOUNDED PRECEDING) - quantity AS later
  FROM bought b JOIN stock s ON b.article_number = s.article_number),
costs AS (SELECT article_number, sum(CAST(greatest(least(quantity, in_stock - later), 0) AS BIGINT) * unit_cost) AS stock_value
  FROM placed GROUP BY article_number)
SELECT s.article_number, CAST(purchased AS BIGINT) AS purchased, CAST(sold AS BIGINT) AS sold,
       CAST(in_stock AS BIGINT) AS in_stock, CAST(stock_value AS DECIMAL(28,4)) AS stock_value
FROM stock s JOIN costs c ON s.article_number = c.article_number
