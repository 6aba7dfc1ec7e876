-- Feed rows except those whose cost is numeric and zero.
SELECT feed_date, part_no, jan, list_price, cost_price FROM prior_feed
WHERE NOT coalesce(regexp_full_match(cost_price, '-?[0-9]+(\.[0-9]+)?') AND CAST(cost_price AS DOUBLE) = 0, false)
