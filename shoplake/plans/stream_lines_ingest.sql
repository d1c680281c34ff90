-- Every feed row exactly once.
SELECT line_no, arrived_at, value FROM feed_lines
