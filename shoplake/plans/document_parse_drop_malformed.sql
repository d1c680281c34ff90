-- Listing documents that are one valid JSON object (unscrubbed), under the fixed listing schema.
SELECT _id, source->>'$.id' AS id, source->>'$.seller_sku' AS seller_sku, source->>'$.title' AS title,
       CASE WHEN json_type(source, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(source->>'$.price' AS DOUBLE)
            WHEN json_type(source, '$.price') = 'VARCHAR'
                 AND regexp_matches(source->>'$.price', '^\s*[-+]?(\d+\.?\d*|\.\d+)\s*$')
            THEN CAST(trim(source->>'$.price') AS DOUBLE) END AS price,
       source->>'$.currency' AS currency,
       CASE WHEN json_type(source, '$.tags') = 'ARRAY' THEN
         list_transform(list_filter(CAST(json_extract(source, '$.tags') AS JSON[]), lambda e: json_type(e) = 'VARCHAR'),
                        lambda e: e->>'$') END AS tags,
       CASE WHEN json_type(source, '$.attrs') = 'OBJECT' THEN
         {'color': source->>'$.attrs.color', 'size': source->>'$.attrs.size',
          'weight_g': CASE WHEN json_type(source, '$.attrs.weight_g') IN ('UBIGINT', 'BIGINT')
                           THEN CAST(source->>'$.attrs.weight_g' AS BIGINT) END} END AS attrs,
       CASE WHEN json_type(source, '$.order_24H_count') IN ('UBIGINT', 'BIGINT') THEN CAST(source->>'$.order_24H_count' AS BIGINT) END AS order_24H_count,
       CASE WHEN json_type(source, '$.order_last_7d_count') IN ('UBIGINT', 'BIGINT') THEN CAST(source->>'$.order_last_7d_count' AS BIGINT) END AS order_last_7d_count,
       CASE WHEN json_type(source, '$.order_last_14d_count') IN ('UBIGINT', 'BIGINT') THEN CAST(source->>'$.order_last_14d_count' AS BIGINT) END AS order_last_14d_count,
       CASE WHEN json_type(source, '$.order_last_30d_count') IN ('UBIGINT', 'BIGINT') THEN CAST(source->>'$.order_last_30d_count' AS BIGINT) END AS order_last_30d_count,
       try_strptime(source->>'$.updated_at', '%Y-%m-%d %H:%M:%S') AS updated_at
FROM listing_source WHERE CASE WHEN json_valid(source) THEN json_type(source) = 'OBJECT' ELSE false END
