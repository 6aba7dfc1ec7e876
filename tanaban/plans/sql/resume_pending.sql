-- Makers and result URLs that no ledger row has finished.
SELECT kind, entry FROM (
  SELECT 'maker' AS kind, name AS entry FROM makers
  UNION ALL
  SELECT 'url', landed_url FROM search_outcomes
  WHERE outcome = 'ok' AND NOT contains(landed_url, 'search_error') AND NOT contains(landed_url, 'tryangle/search_detail')
)
EXCEPT
SELECT kind, entry FROM ledger_entries
