-- SKU codes of current lines matching no snapshot SKU, with whether trimmed upper-case text would match.
WITH cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
known AS (SELECT DISTINCT article_number FROM sku_info_daily)
SELECT l.article_number, count(*) AS lines,
       upper(regexp_replace(l.article_number, '^\s+|\s+$', '', 'g')) IN (SELECT article_number FROM known) AS fixable
FROM cur_lines l
WHERE l.article_number IS NOT NULL AND l.article_number NOT IN (SELECT article_number FROM known)
GROUP BY l.article_number
