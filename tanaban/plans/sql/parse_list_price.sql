-- List price: 999999 for open or missing prices, else the first digit run, else null.
WITH t AS (
  SELECT list_price AS raw_list_price,
         replace(translate(coalesce(list_price, ''), chr(10) || chr(13), '　'), ',', '') AS s
  FROM snapshot_items
)
SELECT raw_list_price,
       CASE WHEN s = '' OR s = '0' OR contains(s, 'OPEN') OR s IN (' ', '　', 'ー', '-', '－') THEN 999999
            WHEN regexp_matches(s, '[0-9]') THEN TRY_CAST(regexp_extract(s, '[0-9]+') AS BIGINT)
            ELSE NULL END AS list_price
FROM t
