-- Occurrences of each space-separated token over all lines of all documents.
WITH lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
                  generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no FROM documents),
toks AS (SELECT doc_id, line_no,
                CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END AS ts FROM lines)
SELECT word, count(*) AS count FROM (SELECT unnest(ts) AS word FROM toks) w GROUP BY word
