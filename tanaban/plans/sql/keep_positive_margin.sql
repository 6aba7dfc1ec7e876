-- Feed rows with a numeric cost strictly below the list price.
SELECT feed_date, part_no, jan, list_price, cost_price FROM prior_feed
WHERE list_price IS NOT NULL
  AND coalesce(regexp_full_match(cost_price, '-?[0-9]+(\.[0-9]+)?'), false)
  AND list_price > CAST(cost_price AS DOUBLE)
