-- Original version of each profit share: smallest order_create_time, modified_date, dt, then the rest.
SELECT id, customer_order_id, article_number, profit, weight_share_in_order, order_create_time, modified_date, dt
FROM bonus_point_log
QUALIFY row_number() OVER (PARTITION BY id ORDER BY order_create_time ASC NULLS FIRST,
    modified_date ASC NULLS FIRST, dt ASC NULLS FIRST, customer_order_id ASC NULLS FIRST,
    article_number ASC NULLS FIRST, profit ASC NULLS FIRST, weight_share_in_order ASC NULLS FIRST) = 1
