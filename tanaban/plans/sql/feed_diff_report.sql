-- Per barcode between the two earlier feeds: added, removed or changed, and the changed columns.
WITH o AS (SELECT * FROM prior_feed WHERE feed_date = DATE '2026-09-30'),
n AS (SELECT * FROM prior_feed WHERE feed_date = DATE '2026-10-31'),
j AS (
  SELECT coalesce(n.jan, o.jan) AS jan, o.jan IS NULL AS added, n.jan IS NULL AS removed,
         list_filter([CASE WHEN o.part_no IS DISTINCT FROM n.part_no THEN 'part_no' END, CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END, CASE WHEN o.list_price IS DISTINCT FROM n.list_price THEN 'list_price' END, CASE WHEN o.cost_price IS DISTINCT FROM n.cost_price THEN 'cost_price' END, CASE WHEN o.made_to_order IS DISTINCT FROM n.made_to_order THEN 'made_to_order' END, CASE WHEN o.backorder IS DISTINCT FROM n.backorder THEN 'backorder' END, CASE WHEN o.lot_only IS DISTINCT FROM n.lot_only THEN 'lot_only' END, CASE WHEN o.stock IS DISTINCT FROM n.stock THEN 'stock' END, CASE WHEN o.proper_stock IS DISTINCT FROM n.proper_stock THEN 'proper_stock' END, CASE WHEN o.image_url IS DISTINCT FROM n.image_url THEN 'image_url' END, CASE WHEN o.item_url IS DISTINCT FROM n.item_url THEN 'item_url' END, CASE WHEN o.maker IS DISTINCT FROM n.maker THEN 'maker' END, CASE WHEN o.order_no IS DISTINCT FROM n.order_no THEN 'order_no' END], lambda x: x IS NOT NULL) AS diff,
         coalesce(n.part_no, o.part_no) AS part_no, coalesce(n.maker, o.maker) AS maker
  FROM n FULL OUTER JOIN o ON n.jan = o.jan
)
SELECT jan,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS status,
       CASE WHEN added OR removed THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed,
       part_no, maker
FROM j
WHERE added OR removed OR len(diff) > 0
