-- One row per token: document, 0-based line index, 0-based token index, token.
WITH lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
                  generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no FROM documents),
toks AS (SELECT doc_id, line_no,
                CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END AS ts FROM lines)
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, CAST(generate_subscripts(ts, 1) - 1 AS INTEGER) AS pos,
       unnest(ts) AS token
FROM toks
