-- Rows whose raw barcode is neither null nor empty.
SELECT jan, part_no, name, list_price, cost_price, order_unit, stock, image_url, item_url, maker, order_no
FROM snapshot_items WHERE coalesce(jan, '') <> ''
