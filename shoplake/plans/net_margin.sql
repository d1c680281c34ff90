-- Profit minus freight minus purchase order cost, for SKUs with profit shares and recent purchases.
WITH shares AS (SELECT * FROM bonus_point_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY order_create_time ASC NULLS FIRST,
      modified_date ASC NULLS FIRST, dt ASC NULLS FIRST, customer_order_id ASC NULLS FIRST,
      article_number ASC NULLS FIRST, profit ASC NULLS FIRST, weight_share_in_order ASC NULLS FIRST) = 1),
first_orders AS (SELECT * FROM customer_order_log WHERE dt >= DATE '2020-09-01'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date ASC NULLS FIRST, dt ASC NULLS FIRST,
      platform ASC NULLS FIRST, order_status ASC NULLS FIRST, created_date ASC NULLS FIRST) = 1),
cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
last_order AS (SELECT l.article_number, max(CAST(o.created_date AS DATE)) AS order_date_last
  FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
  WHERE l.article_number IS NOT NULL AND o.created_date IS NOT NULL
  GROUP BY l.article_number),
cur_po AS (SELECT * FROM purchase_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      purchase_order_no DESC NULLS LAST, supplier_code DESC NULLS LAST, purchase_date DESC NULLS LAST) = 1),
cur_pi AS (SELECT * FROM purchase_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      purchase_order_no DESC NULLS LAST, article_number DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_cost DESC NULLS LAST) = 1),
pf AS (SELECT s.article_number, sum(s.profit) AS profit, sum(s.weight_share_in_order) AS freight
FROM shares s
WHERE s.weight_share_in_order IS NOT NULL AND s.article_number IS NOT NULL
  AND s.customer_order_id IN (SELECT id FROM first_orders WHERE order_status IN ('PAID', 'SHIPPED', 'DELIVERED'))
GROUP BY s.article_number),
poc AS (SELECT pi.article_number, count(DISTINCT pi.purchase_order_no) AS purchase_orders,
       CAST(count(DISTINCT pi.purchase_order_no) * 2.2 AS DECIMAL(22,1)) AS purchase_cost
FROM cur_pi pi JOIN cur_po po ON pi.purchase_order_no = po.purchase_order_no
JOIN last_order lo ON lo.article_number = pi.article_number
WHERE CAST(po.purchase_date AS DATE) BETWEEN CAST(lo.order_date_last - INTERVAL 3 MONTH AS DATE) AND lo.order_date_last
GROUP BY pi.article_number)
SELECT pf.article_number, pf.profit, pf.freight, poc.purchase_cost,
       CAST(pf.profit - pf.freight - poc.purchase_cost AS DECIMAL(38,4)) AS net_margin
FROM pf JOIN poc ON pf.article_number = poc.article_number
