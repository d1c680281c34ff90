-- Distinct strings present both as a feed line and as a watchlist entry.
SELECT value FROM feed_lines INTERSECT SELECT value FROM watch_list
