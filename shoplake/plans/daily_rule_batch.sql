-- Candidates of every valid rule created or updated on 2021-09-01, evaluated at 2021-09-01.
WITH rules_raw AS (
  SELECT *, list_filter(list_transform(string_split(order_status, ','), lambda x: trim(x)), lambda x: x <> '') AS sts,
         CASE WHEN rule_type = 1 AND is_sale = 1 THEN 'slow' WHEN rule_type = 1 AND is_sale = 0 THEN 'dormant'
              WHEN rule_type = 2 THEN 'margin' WHEN rule_type = 8 AND is_sale = 1 THEN 'sprofit'
              WHEN rule_type = 8 AND is_sale = 2 THEN 'sdormant' END AS kind
  FROM sku_rule),
rules AS (
  SELECT id, kind, sts, created_date_ago AS min_age, def_month_last AS win, last_date_months_ago AS pm, item_status,
         create_at, update_at,
         order_num_avg_def_min AS ms_lo, order_num_first_sign AS ms_lo_op,
         order_num_avg_def_max AS ms_hi, order_num_second_sign AS ms_hi_op,
         gross_profit_avg_def_min AS up_lo, gross_profit_first_sign AS up_lo_op,
         gross_profit_avg_def_max AS up_hi, gross_profit_second_sign AS up_hi_op,
         sales_put_freight_begin AS nm_lo, (CASE sales_put_freight_begin_symbol WHEN '<' THEN '>' WHEN '>' THEN '<' WHEN '<=' THEN '>=' WHEN '>=' THEN '<=' ELSE sales_put_freight_begin_symbol END) AS nm_lo_op,
         sales_put_freight_end AS nm_hi, sales_put_freight_end_symbol AS nm_hi_op,
         total_gross_def_min AS tp_lo, total_gross_first_sign AS tp_lo_op,
         total_gross_def_max AS tp_hi, total_gross_second_sign AS tp_hi_op
  FROM rules_raw
  WHERE kind IS NOT NULL AND sts IS NOT NULL AND len(sts) > 0
    AND (kind <> 'slow' OR (coalesce(order_num_first_sign IN ('<', '<=', '>', '>=', '=', '!=', '<>') AND order_num_second_sign IN ('<', '<=', '>', '>=', '=', '!=', '<>'), false)
         AND order_num_avg_def_min IS NOT NULL AND order_num_avg_def_max IS NOT NULL))
    AND (kind NOT IN ('slow', 'dormant') OR (coalesce(gross_profit_first_sign IN ('<', '<=', '>', '>=', '=', '!=', '<>') AND gross_profit_second_sign IN ('<', '<=', '>', '>=', '=', '!=', '<>'), false)
         AND created_date_ago IS NOT NULL AND def_month_last IS NOT NULL AND last_date_months_ago IS NOT NULL
         AND gross_profit_avg_def_min IS NOT NULL AND gross_profit_avg_def_max IS NOT NULL))
    AND (kind <> 'margin' OR (coalesce(sales_put_freight_begin_symbol IN ('<', '<=', '>', '>=', '=', '!=', '<>') AND sales_put_freight_end_symbol IN ('<', '<=', '>', '>=', '=', '!=', '<>'), false)
         AND created_date_ago IS NOT NULL AND def_month_last IS NOT NULL
         AND sales_put_freight_begin IS NOT NULL AND sales_put_freight_end IS NOT NULL))
    AND (kind NOT IN ('sprofit', 'sdormant') OR (def_month_last IS NOT NULL AND item_status IS NOT NULL))
    AND (kind <> 'sprofit' OR (coalesce(total_gross_first_sign IN ('<', '<=', '>', '>=', '=', '!=', '<>') AND total_gross_second_sign IN ('<', '<=', '>', '>=', '=', '!=', '<>'), false)
         AND total_gross_def_min IS NOT NULL AND total_gross_def_max IS NOT NULL))),
snap AS (SELECT * FROM sku_info_daily WHERE dt = DATE '2021-09-01'),
skus AS (SELECT DISTINCT article_number FROM snap),
cur_orders AS (SELECT * FROM customer_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      platform DESC NULLS LAST, order_status DESC NULLS LAST, created_date DESC NULLS LAST) = 1),
cur_lines AS (SELECT * FROM order_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      customer_order_id DESC NULLS LAST, article_number DESC NULLS LAST, listing_id DESC NULLS LAST,
      quantity DESC NULLS LAST, grossprofit DESC NULLS LAST) = 1),
last_order AS (SELECT l.article_number, max(CAST(o.created_date AS DATE)) AS order_date_last
  FROM cur_lines l JOIN cur_orders o ON l.customer_order_id = o.id
  WHERE l.article_number IS NOT NULL AND o.created_date IS NOT NULL
  GROUP BY l.article_number),
cur_po AS (SELECT * FROM purchase_order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      purchase_order_no DESC NULLS LAST, supplier_code DESC NULLS LAST, purchase_date DESC NULLS LAST) = 1),
cur_pi AS (SELECT * FROM purchase_item_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC NULLS LAST, dt DESC NULLS LAST,
      purchase_order_no DESC NULLS LAST, article_number DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_cost DESC NULLS LAST) = 1),
shares AS (SELECT * FROM bonus_point_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY order_create_time ASC NULLS FIRST,
      modified_date ASC NULLS FIRST, dt ASC NULLS FIRST, customer_order_id ASC NULLS FIRST,
      article_number ASC NULLS FIRST, profit ASC NULLS FIRST, weight_share_in_order ASC NULLS FIRST) = 1),
poc AS (
  SELECT pi.article_number, count(DISTINCT pi.purchase_order_no) * 2.2 AS purchase_cost
  FROM cur_pi pi JOIN cur_po po ON pi.purchase_order_no = po.purchase_order_no
  JOIN last_order lo ON lo.article_number = pi.article_number
  WHERE CAST(po.purchase_date AS DATE) BETWEEN CAST(lo.order_date_last - INTERVAL 3 MONTH AS DATE) AND lo.order_date_last
  GROUP BY pi.article_number),
rule_orders AS (
  SELECT r.id AS rule_id, o.* FROM rules r JOIN customer_order_log o ON o.dt >= CAST(DATE '2021-09-01' - to_months(r.win) AS DATE)
  QUALIFY row_number() OVER (PARTITION BY r.id, o.id ORDER BY o.modified_date DESC NULLS LAST, o.dt DESC NULLS LAST,
      o.platform DESC NULLS LAST, o.order_status DESC NULLS LAST, o.created_date DESC NULLS LAST) = 1),
rule_first_orders AS (
  SELECT r.id AS rule_id, o.* FROM rules r JOIN customer_order_log o ON o.dt >= CAST(DATE '2021-09-01' - to_months(r.win) AS DATE)
  QUALIFY row_number() OVER (PARTITION BY r.id, o.id ORDER BY o.modified_date ASC NULLS FIRST, o.dt ASC NULLS FIRST,
      o.platform ASC NULLS FIRST, o.order_status ASC NULLS FIRST, o.created_date ASC NULLS FIRST) = 1),
rule_lines AS (
  SELECT r.id AS rule_id, l.* FROM rules r JOIN order_item_log l ON l.dt >= CAST(DATE '2021-09-01' - to_months(r.win) AS DATE)
  QUALIFY row_number() OVER (PARTITION BY r.id, l.id ORDER BY l.modified_date DESC NULLS LAST, l.dt DESC NULLS LAST,
      l.customer_order_id DESC NULLS LAST, l.article_number DESC NULLS LAST, l.listing_id DESC NULLS LAST,
      l.quantity DESC NULLS LAST, l.grossprofit DESC NULLS LAST) = 1),
kept_lines AS (
  SELECT l.* FROM rule_lines l JOIN rules r ON r.id = l.rule_id
  WHERE l.article_number IS NOT NULL AND EXISTS (
    SELECT 1 FROM rule_orders o WHERE o.rule_id = l.rule_id AND o.id = l.customer_order_id
      AND list_contains(r.sts, o.order_status))),
wq AS (SELECT rule_id, article_number, sum(quantity) AS q, sum(grossprofit) AS gp FROM kept_lines GROUP BY 1, 2),
ugp AS (
  SELECT r.id AS rule_id, l.article_number, sum(l.grossprofit) AS gp, sum(l.quantity) AS q
  FROM rules r JOIN cur_orders o ON list_contains(r.sts, o.order_status)
  JOIN cur_lines l ON l.customer_order_id = o.id
  JOIN last_order lo ON lo.article_number = l.article_number
  WHERE CAST(o.created_date AS DATE) BETWEEN CAST(lo.order_date_last - to_months(r.pm) AS DATE) AND lo.order_date_last
  GROUP BY 1, 2),
pf AS (
  SELECT r.id AS rule_id, s.article_number, sum(s.profit) AS profit, sum(s.weight_share_in_order) AS freight
  FROM rules r JOIN shares s ON s.weight_share_in_order IS NOT NULL AND s.article_number IS NOT NULL
  WHERE EXISTS (SELECT 1 FROM rule_first_orders o WHERE o.rule_id = r.id AND o.id = s.customer_order_id
                  AND list_contains(r.sts, o.order_status))
  GROUP BY 1, 2),
nm AS (SELECT pf.rule_id, pf.article_number, CAST(pf.profit - pf.freight - poc.purchase_cost AS DECIMAL(38,4)) AS nm
       FROM pf JOIN poc ON pf.article_number = poc.article_number),
aged AS (SELECT DISTINCT r.id AS rule_id, s.article_number FROM rules r JOIN snap s ON s.launch_time < CAST(DATE '2021-09-01' - to_months(r.min_age) AS DATE)),
with_status AS (SELECT DISTINCT r.id AS rule_id, s.article_number FROM rules r JOIN snap s ON s.item_status = r.item_status),
retired AS (
  SELECT r.id, a.article_number FROM rules r JOIN aged a ON a.rule_id = r.id
  WHERE r.kind = 'slow'
    AND EXISTS (SELECT 1 FROM wq WHERE wq.rule_id = r.id AND wq.article_number = a.article_number
                  AND coalesce(CASE WHEN r.win > 0 THEN (CASE r.ms_lo_op WHEN '<' THEN wq.q < r.ms_lo * r.win WHEN '<=' THEN wq.q <= r.ms_lo * r.win WHEN '>' THEN wq.q > r.ms_lo * r.win WHEN '>=' THEN wq.q >= r.ms_lo * r.win WHEN '=' THEN wq.q = r.ms_lo * r.win ELSE wq.q <> r.ms_lo * r.win END) AND (CASE r.ms_hi_op WHEN '<' THEN wq.q < r.ms_hi * r.win WHEN '<=' THEN wq.q <= r.ms_hi * r.win WHEN '>' THEN wq.q > r.ms_hi * r.win WHEN '>=' THEN wq.q >= r.ms_hi * r.win WHEN '=' THEN wq.q = r.ms_hi * r.win ELSE wq.q <> r.ms_hi * r.win END) WHEN r.win < 0 THEN (CASE (CASE r.ms_lo_op WHEN '<' THEN '>' WHEN '>' THEN '<' WHEN '<=' THEN '>=' WHEN '>=' THEN '<=' ELSE r.ms_lo_op END) WHEN '<' THEN wq.q < r.ms_lo * r.win WHEN '<=' THEN wq.q <= r.ms_lo * r.win WHEN '>' THEN wq.q > r.ms_lo * r.win WHEN '>=' THEN wq.q >= r.ms_lo * r.win WHEN '=' THEN wq.q = r.ms_lo * r.win ELSE wq.q <> r.ms_lo * r.win END) AND (CASE (CASE r.ms_hi_op WHEN '<' THEN '>' WHEN '>' THEN '<' WHEN '<=' THEN '>=' WHEN '>=' THEN '<=' ELSE r.ms_hi_op END) WHEN '<' THEN wq.q < r.ms_hi * r.win WHEN '<=' THEN wq.q <= r.ms_hi * r.win WHEN '>' THEN wq.q > r.ms_hi * r.win WHEN '>=' THEN wq.q >= r.ms_hi * r.win WHEN '=' THEN wq.q = r.ms_hi * r.win ELSE wq.q <> r.ms_hi * r.win END) END, false))
    AND EXISTS (SELECT 1 FROM ugp WHERE ugp.rule_id = r.id AND ugp.article_number = a.article_number
                  AND coalesce(CASE WHEN ugp.q > 0 THEN (CASE r.up_lo_op WHEN '<' THEN ugp.gp < r.up_lo * ugp.q WHEN '<=' THEN ugp.gp <= r.up_lo * ugp.q WHEN '>' THEN ugp.gp > r.up_lo * ugp.q WHEN '>=' THEN ugp.gp >= r.up_lo * ugp.q WHEN '=' THEN ugp.gp = r.up_lo * ugp.q ELSE ugp.gp <> r.up_lo * ugp.q END) AND (CASE r.up_hi_op WHEN '<' THEN ugp.gp < r.up_hi * ugp.q WHEN '<=' THEN ugp.gp <= r.up_hi * ugp.q WHEN '>' THEN ugp.gp > r.up_hi * ugp.q WHEN '>=' THEN ugp.gp >= r.up_hi * ugp.q WHEN '=' THEN ugp.gp = r.up_hi * ugp.q ELSE ugp.gp <> r.up_hi * ugp.q END) WHEN ugp.q < 0 THEN (CASE (CASE r.up_lo_op WHEN '<' THEN '>' WHEN '>' THEN '<' WHEN '<=' THEN '>=' WHEN '>=' THEN '<=' ELSE r.up_lo_op END) WHEN '<' THEN ugp.gp < r.up_lo * ugp.q WHEN '<=' THEN ugp.gp <= r.up_lo * ugp.q WHEN '>' THEN ugp.gp > r.up_lo * ugp.q WHEN '>=' THEN ugp.gp >= r.up_lo * ugp.q WHEN '=' THEN ugp.gp = r.up_lo * ugp.q ELSE ugp.gp <> r.up_lo * ugp.q END) AND (CASE (CASE r.up_hi_op WHEN '<' THEN '>' WHEN '>' THEN '<' WHEN '<=' THEN '>=' WHEN '>=' THEN '<=' ELSE r.up_hi_op END) WHEN '<' THEN ugp.gp < r.up_hi * ugp.q WHEN '<=' THEN ugp.gp <= r.up_hi * ugp.q WHEN '>' THEN ugp.gp > r.up_hi * ugp.q WHEN '>=' THEN ugp.gp >= r.up_hi * ugp.q WHEN '=' THEN ugp.gp = r.up_hi * ugp.q ELSE ugp.gp <> r.up_hi * ugp.q END) END, false))
  UNION
  SELECT r.id, a.article_number FROM rules r JOIN aged a ON a.rule_id = r.id
  WHERE r.kind = 'dormant'
    AND EXISTS (SELECT 1 FROM last_order lo WHERE lo.article_number = a.article_number
                  AND lo.order_date_last < CAST(DATE '2021-09-01' - to_months(r.win) AS DATE))
    AND EXISTS (SELECT 1 FROM ugp WHERE ugp.rule_id = r.id AND ugp.article_number = a.article_number
                  AND coalesce(CASE WHEN ugp.q > 0 THEN (CASE r.up_lo_op WHEN '<' THEN ugp.gp < r.up_lo * ugp.q WHEN '<=' THEN ugp.gp <= r.up_lo * ugp.q WHEN '>' THEN ugp.gp > r.up_lo * ugp.q WHEN '>=' THEN ugp.gp >= r.up_lo * ugp.q WHEN '=' THEN ugp.gp = r.up_lo * ugp.q ELSE ugp.gp <> r.up_lo * ugp.q END) AND (CASE r.up_hi_op WHEN '<' THEN ugp.gp < r.up_hi * ugp.q WHEN '<=' THEN ugp.gp <= r.up_hi * ugp.q WHEN '>' THEN ugp.gp > r.up_hi * ugp.q WHEN '>=' THEN ugp.gp >= r.up_hi * ugp.q WHEN '=' THEN ugp.gp = r.up_hi * ugp.q ELSE ugp.gp <> r.up_hi * ugp.q END) WHEN ugp.q < 0 THEN (CASE (CASE r.up_lo_op WHEN '<' THEN '>' WHEN '>' THEN '<' WHEN '<=' THEN '>=' WHEN '>=' THEN '<=' ELSE r.up_lo_op END) WHEN '<' THEN ugp.gp < r.up_lo * ugp.q WHEN '<=' THEN ugp.gp <= r.up_lo * ugp.q WHEN '>' THEN ugp.gp > r.up_lo * ugp.q WHEN '>=' THEN ugp.gp >= r.up_lo * ugp.q WHEN '=' THEN ugp.gp = r.up_lo * ugp.q ELSE ugp.gp <> r.up_lo * ugp.q END) AND (CASE (CASE r.up_hi_op WHEN '<' THEN '>' WHEN '>' THEN '<' WHEN '<=' THEN '>=' WHEN '>=' THEN '<=' ELSE r.up_hi_op END) WHEN '<' THEN ugp.gp < r.up_hi * ugp.q WHEN '<=' THEN ugp.gp <= r.up_hi * ugp.q WHEN '>' THEN ugp.gp > r.up_hi * ugp.q WHEN '>=' THEN ugp.gp >= r.up_hi * ugp.q WHEN '=' THEN ugp.gp = r.up_hi * ugp.q ELSE ugp.gp <> r.up_hi * ugp.q END) END, false))
  UNION
  SELECT r.id, a.article_number FROM rules r JOIN aged a ON a.rule_id = r.id
  WHERE r.kind = 'margin'
    AND EXISTS (SELECT 1 FROM last_order lo WHERE lo.article_number = a.article_number
                  AND lo.order_date_last > CAST(DATE '2021-09-01' - to_months(r.win) AS DATE))
    AND EXISTS (SELECT 1 FROM nm WHERE nm.rule_id = r.id AND nm.article_number = a.article_number
                  AND coalesce((CASE r.nm_lo_op WHEN '<' THEN nm.nm < r.nm_lo WHEN '<=' THEN nm.nm <= r.nm_lo WHEN '>' THEN nm.nm > r.nm_lo WHEN '>=' THEN nm.nm >= r.nm_lo WHEN '=' THEN nm.nm = r.nm_lo ELSE nm.nm <> r.nm_lo END) AND (CASE r.nm_hi_op WHEN '<' THEN nm.nm < r.nm_hi WHEN '<=' THEN nm.nm <= r.nm_hi WHEN '>' THEN nm.nm > r.nm_hi WHEN '>=' THEN nm.nm >= r.nm_hi WHEN '=' THEN nm.nm = r.nm_hi ELSE nm.nm <> r.nm_hi END), false))
  UNION
  SELECT r.id, w.article_number FROM rules r JOIN with_status w ON w.rule_id = r.id
  WHERE r.kind = 'sprofit'
    AND EXISTS (SELECT 1 FROM wq WHERE wq.rule_id = r.id AND wq.article_number = w.article_number
                  AND coalesce((CASE r.tp_lo_op WHEN '<' THEN wq.gp < r.tp_lo WHEN '<=' THEN wq.gp <= r.tp_lo WHEN '>' THEN wq.gp > r.tp_lo WHEN '>=' THEN wq.gp >= r.tp_lo WHEN '=' THEN wq.gp = r.tp_lo ELSE wq.gp <> r.tp_lo END) AND (CASE r.tp_hi_op WHEN '<' THEN wq.gp < r.tp_hi WHEN '<=' THEN wq.gp <= r.tp_hi WHEN '>' THEN wq.gp > r.tp_hi WHEN '>=' THEN wq.gp >= r.tp_hi WHEN '=' THEN wq.gp = r.tp_hi ELSE wq.gp <> r.tp_hi END), false))
  UNION
  SELECT r.id, w.article_number FROM rules r JOIN with_status w ON w.rule_id = r.id
  WHERE r.kind = 'sdormant'
    AND EXISTS (SELECT 1 FROM last_order lo WHERE lo.article_number = w.article_number
                  AND lo.order_date_last < CAST(DATE '2021-09-01' - to_months(r.win) AS DATE)))
SELECT DISTINCT t.id, t.article_number FROM retired t JOIN rules r ON r.id = t.id
WHERE CAST(r.create_at AS DATE) = DATE '2021-09-01' OR CAST(r.update_at AS DATE) = DATE '2021-09-01'
