-- Newest version of each order: greatest modified_date, then dt, then the other columns (nulls lowest).
SELECT id, platform, order_status, created_date, modified_date, dt
FROM customer_order_log
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
    platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1
