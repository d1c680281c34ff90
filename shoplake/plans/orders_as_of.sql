-- Each order's newest version among versions changed at or before 2021-06-01 00:00:00.
SELECT id, platform, order_status, created_date, modified_date, dt
FROM customer_order_log
WHERE modified_date <= TIMESTAMP '2021-06-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
    platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1
