-- Products per maker and search price band.
WITH t AS (
  SELECT maker, replace(translate(coalesce(list_price, ''), chr(10) || chr(13), '　'), ',', '') AS s FROM snapshot_items
), p AS (
  SELECT maker,
         CASE WHEN s = '' OR s = '0' OR contains(s, 'OPEN') OR s IN (' ', '　', 'ー', '-', '－') THEN 999999
              WHEN regexp_matches(s, '[0-9]') THEN TRY_CAST(regexp_extract(s, '[0-9]+') AS BIGINT) END AS price
  FROM t
), b AS (
  SELECT maker,
    CASE WHEN price BETWEEN 0 AND 50 THEN 0 WHEN price BETWEEN 51 AND 100 THEN 51
         WHEN price BETWEEN 101 AND 300 THEN 101 WHEN price BETWEEN 301 AND 1200 THEN 301
         WHEN price BETWEEN 1201 AND 6000 THEN 1201 WHEN price BETWEEN 6001 AND 36000 THEN 6001
         WHEN price BETWEEN 36001 AND 252000 THEN 36001 WHEN price BETWEEN 252001 AND 2016000 THEN 252001
         WHEN price BETWEEN 2016001 AND 10000000 THEN 2016001 END AS lo,
    CASE WHEN price BETWEEN 0 AND 50 THEN 50 WHEN price BETWEEN 51 AND 100 THEN 100
         WHEN price BETWEEN 101 AND 300 THEN 300 WHEN price BETWEEN 301 AND 1200 THEN 1200
         WHEN price BETWEEN 1201 AND 6000 THEN 6000 WHEN price BETWEEN 6001 AND 36000 THEN 36000
         WHEN price BETWEEN 36001 AND 252000 THEN 252000 WHEN price BETWEEN 252001 AND 2016000 THEN 2016000
         WHEN price BETWEEN 2016001 AND 10000000 THEN 10000000 END AS hi
  FROM p
)
SELECT maker, lo, hi, count(*) AS products FROM b GROUP BY maker, lo, hi
