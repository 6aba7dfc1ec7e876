-- The snapshot as stored.
SELECT jan, part_no, name, list_price, cost_price, order_unit, stock, image_url, item_url, maker, order_no
FROM snapshot_items
