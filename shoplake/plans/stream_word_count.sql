-- Running word counts over the feed lines: occurrences of each space-separated token.
WITH lines AS (SELECT line_no AS doc_id, value AS line,
                  0 AS line_no FROM feed_lines),
toks AS (SELECT doc_id, line_no,
                CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END AS ts FROM lines)
SELECT word, count(*) AS count FROM (SELECT unnest(ts) AS word FROM toks) w GROUP BY word
