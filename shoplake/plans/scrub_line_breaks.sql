-- Listing documents with each unescaped \n or \r escape replaced by one space (two passes, since
-- a match consumes the character before it).
SELECT _id, regexp_replace(regexp_replace(source, '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g'), '(^|[^\\])((?:\\\\)*)\\[nr]', '\1\2 ', 'g') AS source FROM listing_source
