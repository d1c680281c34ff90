-- Listing documents after upserting the trailing order counts at 2021-09-01 by id.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
pairs AS (SELECT DISTINCT l.listing_id, o.id AS order_id, o.created_date
          FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
          WHERE l.listing_id IS NOT NULL AND o.created_date IS NOT NULL
            AND o.created_date > TIMESTAMP '2021-09-01 00:00:00' - INTERVAL 30 DAY
            AND o.created_date <= TIMESTAMP '2021-09-01 00:00:00'),
counts AS (SELECT listing_id AS id,
       count(*) FILTER (WHERE created_date > TIMESTAMP '2021-09-01 00:00:00' - INTERVAL 24 HOUR) AS order_24H_count,
       count(*) FILTER (WHERE created_date > TIMESTAMP '2021-09-01 00:00:00' - INTERVAL 7 DAY) AS order_last_7d_count,
       count(*) FILTER (WHERE created_date > TIMESTAMP '2021-09-01 00:00:00' - INTERVAL 14 DAY) AS order_last_14d_count,
       count(*) AS order_last_30d_count
FROM pairs GROUP BY listing_id),
docs AS (SELECT _id, source->>'$.title' AS title,
    CAST(source->>'$.order_24H_count' AS BIGINT) AS c24, CAST(source->>'$.order_last_7d_count' AS BIGINT) AS c7,
    CAST(source->>'$.order_last_14d_count' AS BIGINT) AS c14, CAST(source->>'$.order_last_30d_count' AS BIGINT) AS c30
  FROM (SELECT _id, regexp_replace(regexp_replace(source, '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g'), '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g') AS source FROM listing_source) d WHERE CASE WHEN json_valid(source) THEN json_type(source) = 'OBJECT' ELSE false END)
SELECT coalesce(c.id, d._id) AS id, d.title,
       coalesce(c.order_24H_count, d.c24) AS order_24H_count, coalesce(c.order_last_7d_count, d.c7) AS order_last_7d_count,
       coalesce(c.order_last_14d_count, d.c14) AS order_last_14d_count, coalesce(c.order_last_30d_count, d.c30) AS order_last_30d_count
FROM docs d FULL JOIN counts c ON c.id = d._id
