-- Landed URL is a result list unless it names an error or detail page.
SELECT probe_id, NOT contains(landed_url, 'search_error') AND NOT contains(landed_url, 'tryangle/search_detail') AS is_result
FROM search_outcomes
