-- Over-full kana probes: two halves of the band, or the band flagged overflow.
WITH t AS (
  SELECT probe_id, lo, hi, greatest(CAST(floor(hi / 2) AS BIGINT), lo + 10) AS h
  FROM search_outcomes
  WHERE outcome = 'too_many' AND kana IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL
)
SELECT probe_id, lo, hi, true AS overflow FROM t WHERE hi - lo <= 10
UNION ALL SELECT probe_id, lo, h, false FROM t WHERE hi - lo > 10
UNION ALL SELECT probe_id, h + 1, hi, false FROM t WHERE hi - lo > 10
