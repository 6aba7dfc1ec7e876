-- Feed rows whose fourteen values occur exactly once across both feeds.
SELECT min(feed_date) AS feed_date, part_no, jan, name, list_price, cost_price, made_to_order, backorder,
       lot_only, stock, proper_stock, image_url, item_url, maker, order_no
FROM prior_feed
WHERE feed_date IN (DATE '2026-09-30', DATE '2026-10-31')
GROUP BY part_no, jan, name, list_price, cost_price, made_to_order, backorder, lot_only, stock, proper_stock,
         image_url, item_url, maker, order_no
HAVING count(*) = 1
