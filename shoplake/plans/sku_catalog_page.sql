-- Page 3 (size 50) of the distinct 2021-09-01 snapshot rows in article number order, with ranks.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY article_number ASC NULLS FIRST, sku_name ASC NULLS FIRST,
             brand ASC NULLS FIRST, category ASC NULLS FIRST, launch_time ASC NULLS FIRST,
             item_status ASC NULLS FIRST) AS rank,
         article_number, sku_name, brand, category, launch_time, item_status
  FROM (SELECT DISTINCT article_number, sku_name, brand, category, launch_time, item_status
        FROM sku_info_daily WHERE dt = DATE '2021-09-01') d) r
WHERE rank BETWEEN 101 AND 150
ORDER BY rank
