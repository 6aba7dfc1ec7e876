-- Name: one trailing U+3000 then one trailing space dropped, full-width hyphen unified,
-- leading Unicode whitespace stripped.
WITH t AS (
  SELECT name AS raw_name, translate(coalesce(name, ''), chr(10) || chr(13), '　') AS n FROM snapshot_items
), a AS (
  SELECT raw_name, CASE WHEN suffix(n, '　') THEN left(n, length(n) - 1) ELSE n END AS n FROM t
), b AS (
  SELECT raw_name, CASE WHEN suffix(n, ' ') THEN left(n, length(n) - 1) ELSE n END AS n FROM a
)
SELECT raw_name,
       regexp_replace(replace(n, '－', '-'),
         '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '') AS name
FROM b
