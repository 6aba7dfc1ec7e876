-- Every raw column: null as empty, LF as U+3000, CR removed.
SELECT
  translate(coalesce(jan, ''), chr(10) || chr(13), '　') AS jan,
  translate(coalesce(part_no, ''), chr(10) || chr(13), '　') AS part_no,
  translate(coalesce(name, ''), chr(10) || chr(13), '　') AS name,
  translate(coalesce(list_price, ''), chr(10) || chr(13), '　') AS list_price,
  translate(coalesce(cost_price, ''), chr(10) || chr(13), '　') AS cost_price,
  translate(coalesce(order_unit, ''), chr(10) || chr(13), '　') AS order_unit,
  translate(coalesce(stock, ''), chr(10) || chr(13), '　') AS stock,
  translate(coalesce(image_url, ''), chr(10) || chr(13), '　') AS image_url,
  translate(coalesce(item_url, ''), chr(10) || chr(13), '　') AS item_url,
  translate(coalesce(maker, ''), chr(10) || chr(13), '　') AS maker,
  translate(coalesce(order_no, ''), chr(10) || chr(13), '　') AS order_no
FROM snapshot_items
