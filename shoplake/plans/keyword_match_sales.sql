-- Matching sale lines per day, over all days.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
snap AS (SELECT article_number, sku_name AS title, brand FROM sku_info_daily WHERE dt = DATE '2021-09-01'
         QUALIFY row_number() OVER (PARTITION BY article_number ORDER BY sku_name DESC NULLS LAST, brand DESC NULLS LAST,
             category DESC NULLS LAST, launch_time DESC NULLS LAST, item_status DESC NULLS LAST) = 1),
details AS (SELECT l.id, CAST(o.created_date AS DATE) AS sale_date, l.article_number, s.title, s.brand
            FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
            LEFT JOIN snap s ON s.article_number = l.article_number
            WHERE o.created_date IS NOT NULL),
matches AS (SELECT * FROM details
            WHERE title IS NOT NULL
              AND list_has_all(list_filter(regexp_split_to_array(lower(title), '\s+'), lambda t: t <> ''), ['storage', 'box']))
SELECT sale_date, count(*) AS hits FROM matches GROUP BY sale_date
