-- Loaded listing documents per distinct string tag.
WITH d AS (SELECT _id, regexp_replace(regexp_replace(source, '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g'), '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g') AS source FROM listing_source),
v AS (SELECT _id, source FROM d WHERE CASE WHEN json_valid(source) THEN json_type(source) = 'OBJECT' ELSE false END AND json_type(source, '$.tags') = 'ARRAY'),
t AS (SELECT DISTINCT _id, e->>'$' AS tag
      FROM (SELECT _id, unnest(CAST(json_extract(source, '$.tags') AS JSON[])) AS e FROM v) x
      WHERE json_type(e) = 'VARCHAR')
SELECT tag, count(*) AS listings FROM t GROUP BY tag
