-- Barcode: spaces removed, first ASCII digit run, left-padded to 13 (never cut).
WITH t AS (
  SELECT jan AS raw_jan,
         regexp_extract(regexp_replace(translate(coalesce(jan, ''), chr(10) || chr(13), '　'), '[ 　]', '', 'g'), '[0-9]+') AS d
  FROM snapshot_items
)
SELECT raw_jan, CASE WHEN length(d) >= 13 THEN d ELSE lpad(d, 13, '0') END AS jan FROM t
