-- Image path made absolute; blank when malformed or a placeholder.
WITH t AS (
  SELECT image_url AS raw_image_url, translate(coalesce(image_url, ''), chr(10) || chr(13), '　') AS s FROM snapshot_items
), u AS (
  SELECT raw_image_url, CASE WHEN s <> '' THEN 'https://shop.example' || s ELSE '' END AS f FROM t
)
SELECT raw_image_url,
       CASE WHEN regexp_matches(f, '[ 　\t]')
              OR contains(f, 'https://shop.example/tryangle/shohin/gazo/.jpg')
              OR contains(f, 'https://shop.example/tryangle/shohin/gazo/0.jpg') THEN '' ELSE f END AS image_url
FROM u
