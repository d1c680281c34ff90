-- The first 20 snapshot rows of 2021-09-01 ordered by every column, nulls first.
SELECT * FROM sku_info_daily WHERE dt = DATE '2021-09-01'
ORDER BY article_number ASC NULLS FIRST, sku_name ASC NULLS FIRST, brand ASC NULLS FIRST,
         category ASC NULLS FIRST, launch_time ASC NULLS FIRST, item_status ASC NULLS FIRST, dt ASC NULLS FIRST
LIMIT 20
