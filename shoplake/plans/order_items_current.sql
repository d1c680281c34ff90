-- Newest version of each order line.
SELECT id, customer_order_id, article_number, listing_id, quantity, grossprofit, modified_date, dt
FROM order_item_log
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
    customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
    quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1
