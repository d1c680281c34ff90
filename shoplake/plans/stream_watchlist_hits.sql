-- Per watched value seen in the feed: matching lines, first and last arrival.
SELECT f.value, count(*) AS hits, min(f.arrived_at) AS first_arrived, max(f.arrived_at) AS last_arrived
FROM feed_lines f WHERE f.value IN (SELECT value FROM watch_list)
GROUP BY f.value
