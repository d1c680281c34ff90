-- Loaded listing documents: id, seller_sku, title and currency as decoded JSON strings.
WITH d AS (SELECT _id, regexp_replace(regexp_replace(source, '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g'), '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g') AS source FROM listing_source)
SELECT source->>'$.id' AS id, source->>'$.seller_sku' AS seller_sku, source->>'$.title' AS title,
       source->>'$.currency' AS currency
FROM d WHERE CASE WHEN json_valid(source) THEN json_type(source) = 'OBJECT' ELSE false END
