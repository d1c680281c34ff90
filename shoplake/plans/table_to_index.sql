-- One document per SKU of the 2021-09-01 snapshot, from its greatest row in table order.
SELECT article_number AS _id, sku_name, brand, category, launch_time, item_status
FROM sku_info_daily WHERE dt = DATE '2021-09-01'
QUALIFY row_number() OVER (PARTITION BY article_number ORDER BY sku_name DESC NULLS LAST, brand DESC NULLS LAST,
    category DESC NULLS LAST, launch_time DESC NULLS LAST, item_status DESC NULLS LAST, dt DESC NULLS LAST) = 1
