-- Listing page URLs pointed at result page 1.
WITH t AS (
  SELECT page_id, regexp_replace(url, '([?&])page=[^&]*(&|$)', '\1', 'g') AS s FROM listing_pages
)
SELECT page_id,
       CASE WHEN strpos(s, 'filtering_search?') > 0
            THEN left(s, strpos(s, 'filtering_search?') + 16) || 'page=1&' || substr(s, strpos(s, 'filtering_search?') + 17)
       END AS url
FROM t
