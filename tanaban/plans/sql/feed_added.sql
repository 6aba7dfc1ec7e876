-- Rows of the newer feed whose part number the older feed lacks.
SELECT n.part_no, n.jan, n.name, n.list_price, n.cost_price, n.stock, n.maker, n.order_no
FROM prior_feed n
WHERE n.feed_date = DATE '2026-10-31'
  AND NOT EXISTS (SELECT 1 FROM prior_feed o WHERE o.feed_date = DATE '2026-09-30' AND o.part_no = n.part_no)
