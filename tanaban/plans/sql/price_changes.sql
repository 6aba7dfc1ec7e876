-- Products in both earlier feeds whose list price or cost changed.
SELECT n.jan, n.part_no, n.maker, o.list_price AS old_list_price, n.list_price AS new_list_price,
       o.cost_price AS old_cost_price, n.cost_price AS new_cost_price
FROM prior_feed n JOIN prior_feed o ON n.jan = o.jan
WHERE n.feed_date = DATE '2026-10-31' AND o.feed_date = DATE '2026-09-30'
  AND (o.list_price IS DISTINCT FROM n.list_price OR o.cost_price IS DISTINCT FROM n.cost_price)
