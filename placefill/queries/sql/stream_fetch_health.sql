SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
       count(*) FILTER (http_status = 200 AND html IS NOT NULL) AS good,
       count(*) FILTER (http_status IN (404, 410)) AS gone, count(*) FILTER (http_status = 429) AS throttled,
       fetches - good - gone - throttled AS failed
FROM (SELECT DISTINCT * FROM crawl_pages)
GROUP BY hour_start
