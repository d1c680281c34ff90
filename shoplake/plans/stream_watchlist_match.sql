-- Distinct feed lines present in the watchlist, over all batches.
SELECT value FROM feed_lines INTERSECT SELECT value FROM watch_list
