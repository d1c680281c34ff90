-- Newest version of each purchase line.
SELECT id, purchase_order_no, article_number, quantity, unit_cost, modified_date, dt
FROM purchase_item_log
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
    purchase_order_no DESC NULLS LAST, article_number DESC NULLS LAST, quantity DESC NULLS LAST,
    unit_cost DESC NULLS LAST) = 1
