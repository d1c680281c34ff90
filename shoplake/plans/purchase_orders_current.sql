-- Newest version of each purchase order.
SELECT id, purchase_order_no, supplier_code, purchase_date, modified_date, dt
FROM purchase_order_log
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
    purchase_order_no DESC NULLS LAST, supplier_code DESC NULLS LAST, purchase_date DESC NULLS LAST) = 1
