-- Cost: commas removed; exactly '-' becomes '-1'; other text unchanged.
WITH t AS (
  SELECT cost_price AS raw_cost_price,
         replace(translate(coalesce(cost_price, ''), chr(10) || chr(13), '　'), ',', '') AS s
  FROM snapshot_items
)
SELECT raw_cost_price, CASE WHEN s = '-' THEN '-1' ELSE s END AS cost_price FROM t
