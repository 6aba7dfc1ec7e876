-- Made to order, backorder and sold-in-lots flags.
WITH t AS (
  SELECT name, stock, order_unit,
         translate(coalesce(name, ''), chr(10) || chr(13), '　') AS n,
         translate(coalesce(stock, ''), chr(10) || chr(13), '　') AS s,
         ltrim(regexp_extract(translate(coalesce(order_unit, ''), chr(10) || chr(13), '　'), '[0-9]+'), '0') AS d
  FROM snapshot_items
)
SELECT name, stock, order_unit,
       contains(n, '受注生産') AS made_to_order,
       s = '取寄品' AS backorder,
       (length(d) > 1 OR (length(d) = 1 AND d >= '2')) AS lot_only
FROM t
