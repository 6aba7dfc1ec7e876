-- Every result page of each successful search, from the stated page count.
WITH r AS (
  SELECT probe_id, landed_url,
         TRY_CAST(translate(list_extract(regexp_extract_all(replace(hit_text, ',', ''), '[0-9０-９]+'), -1),
                            '０１２３４５６７８９', '0123456789') AS INTEGER) AS pages
  FROM search_outcomes
  WHERE outcome = 'ok' AND NOT contains(landed_url, 'search_error') AND NOT contains(landed_url, 'tryangle/search_detail')
), n AS (
  SELECT probe_id, landed_url, unnest(generate_series(1, pages)) AS page FROM r WHERE pages >= 1
), p AS (
  SELECT probe_id, CAST(page AS INTEGER) AS page,
         regexp_replace(landed_url, '([?&])page=[^&]*(&|$)', '\1', 'g') AS s
  FROM n
)
SELECT probe_id, page,
       CASE WHEN strpos(s, 'filtering_search?') > 0
            THEN left(s, strpos(s, 'filtering_search?') + 16) || 'page=' || page || '&' || substr(s, strpos(s, 'filtering_search?') + 17)
       END AS url
FROM p
