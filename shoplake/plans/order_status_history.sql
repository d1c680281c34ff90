-- Per order: distinct versions, first and current status, first and last change, sorted statuses.
WITH v AS (SELECT DISTINCT * FROM customer_order_log),
first AS (
  SELECT id, order_status AS first_status FROM v
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date ASC NULLS FIRST, dt ASC NULLS FIRST,
      platform ASC NULLS FIRST, order_status ASC NULLS FIRST, created_date ASC NULLS FIRST) = 1),
cur AS (
  SELECT id, order_status AS current_status FROM v
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
agg AS (
  SELECT id, count(*) AS versions, min(modified_date) AS first_modified, max(modified_date) AS last_modified,
         coalesce(list_sort(list_distinct(list(order_status) FILTER (WHERE order_status IS NOT NULL))), []) AS statuses
  FROM v GROUP BY id)
SELECT agg.id, versions, first_status, current_status, first_modified, last_modified, statuses
FROM agg JOIN first USING (id) JOIN cur USING (id)
