-- Search URL of each probe, by the fields present.
WITH t AS (
  SELECT probe_id, lo, part_char, kana,
         coalesce(maker, '') AS m, coalesce(CAST(lo AS VARCHAR), '') AS l, coalesce(CAST(hi AS VARCHAR), '') AS h,
         coalesce(part_char, '') AS c, coalesce(kana, '') AS k
  FROM search_outcomes
)
SELECT probe_id,
  'https://shop.example/tryangle/productsearch/filtering_search?' ||
  CASE WHEN lo IS NULL THEN 'maker_name=' || m
       WHEN part_char IS NULL THEN 'maker_name=' || m || '&base_price_over=' || l || '&base_price_under=' || h
       WHEN kana IS NULL THEN 'maker_name=' || m || '&part_number=' || c || '&base_price_over=' || l || '&base_price_under=' || h
       ELSE 'part_number=' || c || '&maker_name=' || m || '&haiban=1&base_price_over=' || l || '&base_price_under=' || h
            || '&keyword=' || k || '&keyword_pattern=2' END AS url
FROM t
