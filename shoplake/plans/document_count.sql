-- Documents scanned, loaded (one valid JSON object after scrubbing) and rejected.
WITH d AS (SELECT _id, regexp_replace(regexp_replace(source, '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g'), '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g') AS source FROM listing_source)
SELECT count(*) AS documents, count(*) FILTER (WHERE CASE WHEN json_valid(source) THEN json_type(source) = 'OBJECT' ELSE false END) AS loaded,
       count(*) - count(*) FILTER (WHERE CASE WHEN json_valid(source) THEN json_type(source) = 'OBJECT' ELSE false END) AS rejected
FROM d
