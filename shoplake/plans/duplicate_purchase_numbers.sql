-- Purchase order numbers held by two or more current purchase orders, ids ascending.
WITH cur_po AS (SELECT * FROM purchase_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      purchase_order_no DESC NULLS LAST, supplier_code DESC NULLS LAST, purchase_date DESC NULLS LAST) = 1)
SELECT purchase_order_no, list_sort(list(id)) AS ids
FROM cur_po GROUP BY purchase_order_no HAVING count(*) >= 2
