-- Rows per change log and non-zero load delay in days.
SELECT 'customer_order_log' AS table_name, CAST(date_diff('day', CAST(modified_date AS DATE), dt) AS INTEGER) AS delay_days, count(*) AS rows
FROM customer_order_log WHERE dt <> CAST(modified_date AS DATE) GROUP BY 2
UNION ALL
SELECT 'order_item_log' AS table_name, CAST(date_diff('day', CAST(modified_date AS DATE), dt) AS INTEGER) AS delay_days, count(*) AS rows
FROM order_item_log WHERE dt <> CAST(modified_date AS DATE) GROUP BY 2
UNION ALL
SELECT 'bonus_point_log' AS table_name, CAST(date_diff('day', CAST(modified_date AS DATE), dt) AS INTEGER) AS delay_days, count(*) AS rows
FROM bonus_point_log WHERE dt <> CAST(modified_date AS DATE) GROUP BY 2
UNION ALL
SELECT 'purchase_order_log' AS table_name, CAST(date_diff('day', CAST(modified_date AS DATE), dt) AS INTEGER) AS delay_days, count(*) AS rows
FROM purchase_order_log WHERE dt <> CAST(modified_date AS DATE) GROUP BY 2
UNION ALL
SELECT 'purchase_item_log' AS table_name, CAST(date_diff('day', CAST(modified_date AS DATE), dt) AS INTEGER) AS delay_days, count(*) AS rows
FROM purchase_item_log WHERE dt <> CAST(modified_date AS DATE) GROUP BY 2
