-- Listings without a document, with an invalid one, or with counters other than the trailing order counts.
WITH cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
pairs AS (SELECT DISTINCT l.listing_id, o.id AS order_id, o.created_date
          FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
          WHERE l.listing_id IS NOT NULL AND o.created_date IS NOT NULL
            AND o.created_date > TIMESTAMP '2021-09-01 00:00:00' - INTERVAL 30 DAY
            AND o.created_date <= TIMESTAMP '2021-09-01 00:00:00'),
counts AS (SELECT listing_id AS id,
       count(*) FILTER (WHERE created_date > TIMESTAMP '2021-09-01 00:00:00' - INTERVAL 24 HOUR) AS order_24H_count,
       count(*) FILTER (WHERE created_date > TIMESTAMP '2021-09-01 00:00:00' - INTERVAL 7 DAY) AS order_last_7d_count,
       count(*) FILTER (WHERE created_date > TIMESTAMP '2021-09-01 00:00:00' - INTERVAL 14 DAY) AS order_last_14d_count,
       count(*) AS order_last_30d_count
FROM pairs GROUP BY listing_id),
d AS (SELECT _id, regexp_replace(regexp_replace(source, '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g'), '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g') AS source FROM listing_source),
valid AS (SELECT _id, CASE WHEN json_valid(source) THEN json_type(source) = 'OBJECT' ELSE false END AS valid,
  CASE WHEN json_valid(source) THEN source ELSE '{}' END AS source FROM d),
found AS (SELECT coalesce(_id, c.id) AS id, _id, valid, list_filter([CASE WHEN NOT (coalesce(json_type(source, '$.order_24H_count') IN ('UBIGINT', 'BIGINT'), false) AND TRY_CAST(source->>'$.order_24H_count' AS BIGINT) IS NOT DISTINCT FROM coalesce(c.order_24H_count, 0)) THEN 'order_24H_count' END, CASE WHEN NOT (coalesce(json_type(source, '$.order_last_7d_count') IN ('UBIGINT', 'BIGINT'), false) AND TRY_CAST(source->>'$.order_last_7d_count' AS BIGINT) IS NOT DISTINCT FROM coalesce(c.order_last_7d_count, 0)) THEN 'order_last_7d_count' END, CASE WHEN NOT (coalesce(json_type(source, '$.order_last_14d_count') IN ('UBIGINT', 'BIGINT'), false) AND TRY_CAST(source->>'$.order_last_14d_count' AS BIGINT) IS NOT DISTINCT FROM coalesce(c.order_last_14d_count, 0)) THEN 'order_last_14d_count' END, CASE WHEN NOT (coalesce(json_type(source, '$.order_last_30d_count') IN ('UBIGINT', 'BIGINT'), false) AND TRY_CAST(source->>'$.order_last_30d_count' AS BIGINT) IS NOT DISTINCT FROM coalesce(c.order_last_30d_count, 0)) THEN 'order_last_30d_count' END], lambda x: x IS NOT NULL) AS fields
  FROM valid FULL JOIN counts c ON c.id = _id)
SELECT id, CASE WHEN _id IS NULL THEN 'missing' WHEN NOT valid THEN 'invalid' ELSE 'stale' END AS finding,
       CASE WHEN _id IS NOT NULL AND valid THEN fields END AS stale_fields
FROM found WHERE _id IS NULL OR NOT valid OR len(fields) > 0
