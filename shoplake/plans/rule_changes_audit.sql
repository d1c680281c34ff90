-- Parameters that differ between the loads of 2021-08-31 and 2021-09-01.
WITH chosen AS (SELECT * FROM sku_rule_load QUALIFY row_number() OVER (PARTITION BY dt, id ORDER BY
    update_at DESC NULLS LAST, create_at DESC NULLS LAST, rule_type DESC NULLS LAST, rule_name DESC NULLS LAST, order_status DESC NULLS LAST, created_date_ago DESC NULLS LAST, def_month_last DESC NULLS LAST, is_sale DESC NULLS LAST, order_num_first_sign DESC NULLS LAST, order_num_avg_def_min DESC NULLS LAST, order_num_second_sign DESC NULLS LAST, order_num_avg_def_max DESC NULLS LAST, last_date_months_ago DESC NULLS LAST, gross_profit_first_sign DESC NULLS LAST, gross_profit_avg_def_min DESC NULLS LAST, gross_profit_second_sign DESC NULLS LAST, gross_profit_avg_def_max DESC NULLS LAST, sales_put_freight_begin DESC NULLS LAST, sales_put_freight_begin_symbol DESC NULLS LAST, sales_put_freight_end_symbol DESC NULLS LAST, sales_put_freight_end DESC NULLS LAST, total_gross_first_sign DESC NULLS LAST, total_gross_def_min DESC NULLS LAST, total_gross_second_sign DESC NULLS LAST, total_gross_def_max DESC NULLS LAST, item_status DESC NULLS LAST) = 1),
pairs AS (SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change, unnest([
    {'parameter': 'rule_type', 'old_value': CAST(o.rule_type AS VARCHAR), 'new_value': CAST(n.rule_type AS VARCHAR)},
    {'parameter': 'rule_name', 'old_value': CAST(o.rule_name AS VARCHAR), 'new_value': CAST(n.rule_name AS VARCHAR)},
    {'parameter': 'order_status', 'old_value': CAST(o.order_status AS VARCHAR), 'new_value': CAST(n.order_status AS VARCHAR)},
    {'parameter': 'created_date_ago', 'old_value': CAST(o.created_date_ago AS VARCHAR), 'new_value': CAST(n.created_date_ago AS VARCHAR)},
    {'parameter': 'def_month_last', 'old_value': CAST(o.def_month_last AS VARCHAR), 'new_value': CAST(n.def_month_last AS VARCHAR)},
    {'parameter': 'is_sale', 'old_value': CAST(o.is_sale AS VARCHAR), 'new_value': CAST(n.is_sale AS VARCHAR)},
    {'parameter': 'order_num_first_sign', 'old_value': CAST(o.order_num_first_sign AS VARCHAR), 'new_value': CAST(n.order_num_first_sign AS VARCHAR)},
    {'parameter': 'order_num_avg_def_min', 'old_value': CAST(o.order_num_avg_def_min AS VARCHAR), 'new_value': CAST(n.order_num_avg_def_min AS VARCHAR)},
    {'parameter': 'order_num_second_sign', 'old_value': CAST(o.order_num_second_sign AS VARCHAR), 'new_value': CAST(n.order_num_second_sign AS VARCHAR)},
    {'parameter': 'order_num_avg_def_max', 'old_value': CAST(o.order_num_avg_def_max AS VARCHAR), 'new_value': CAST(n.order_num_avg_def_max AS VARCHAR)},
    {'parameter': 'last_date_months_ago', 'old_value': CAST(o.last_date_months_ago AS VARCHAR), 'new_value': CAST(n.last_date_months_ago AS VARCHAR)},
    {'parameter': 'gross_profit_first_sign', 'old_value': CAST(o.gross_profit_first_sign AS VARCHAR), 'new_value': CAST(n.gross_profit_first_sign AS VARCHAR)},
    {'parameter': 'gross_profit_avg_def_min', 'old_value': CAST(o.gross_profit_avg_def_min AS VARCHAR), 'new_value': CAST(n.gross_profit_avg_def_min AS VARCHAR)},
    {'parameter': 'gross_profit_second_sign', 'old_value': CAST(o.gross_profit_second_sign AS VARCHAR), 'new_value': CAST(n.gross_profit_second_sign AS VARCHAR)},
    {'parameter': 'gross_profit_avg_def_max', 'old_value': CAST(o.gross_profit_avg_def_max AS VARCHAR), 'new_value': CAST(n.gross_profit_avg_def_max AS VARCHAR)},
    {'parameter': 'sales_put_freight_begin', 'old_value': CAST(o.sales_put_freight_begin AS VARCHAR), 'new_value': CAST(n.sales_put_freight_begin AS VARCHAR)},
    {'parameter': 'sales_put_freight_begin_symbol', 'old_value': CAST(o.sales_put_freight_begin_symbol AS VARCHAR), 'new_value': CAST(n.sales_put_freight_begin_symbol AS VARCHAR)},
    {'parameter': 'sales_put_freight_end_symbol', 'old_value': CAST(o.sales_put_freight_end_symbol AS VARCHAR), 'new_value': CAST(n.sales_put_freight_end_symbol AS VARCHAR)},
    {'parameter': 'sales_put_freight_end', 'old_value': CAST(o.sales_put_freight_end AS VARCHAR), 'new_value': CAST(n.sales_put_freight_end AS VARCHAR)},
    {'parameter': 'total_gross_first_sign', 'old_value': CAST(o.total_gross_first_sign AS VARCHAR), 'new_value': CAST(n.total_gross_first_sign AS VARCHAR)},
    {'parameter': 'total_gross_def_min', 'old_value': CAST(o.total_gross_def_min AS VARCHAR), 'new_value': CAST(n.total_gross_def_min AS VARCHAR)},
    {'parameter': 'total_gross_second_sign', 'old_value': CAST(o.total_gross_second_sign AS VARCHAR), 'new_value': CAST(n.total_gross_second_sign AS VARCHAR)},
    {'parameter': 'total_gross_def_max', 'old_value': CAST(o.total_gross_def_max AS VARCHAR), 'new_value': CAST(n.total_gross_def_max AS VARCHAR)},
    {'parameter': 'item_status', 'old_value': CAST(o.item_status AS VARCHAR), 'new_value': CAST(n.item_status AS VARCHAR)}]) AS value
  FROM (SELECT * FROM chosen WHERE dt = DATE '2021-08-31') o
  FULL JOIN (SELECT * FROM chosen WHERE dt = DATE '2021-09-01') n ON o.id = n.id)
SELECT id, value.parameter AS parameter, change, value.old_value AS old_value, value.new_value AS new_value
FROM pairs WHERE value.old_value IS DISTINCT FROM value.new_value
