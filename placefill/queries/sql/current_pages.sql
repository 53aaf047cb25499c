WITH fetched AS (
    SELECT *, coalesce(http_status = 200 AND html IS NOT NULL, false) AS good
    FROM (SELECT 'crawl' AS site, * FROM crawl_pages UNION SELECT 'member', * FROM member_pages)
), newest AS (
    SELECT site, url, fetch_id, fetched_at, length(html) AS html_length
    FROM fetched
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY site, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT site, url, fetch_id, fetched_at, html_length, fetches, failures
FROM (SELECT site, url, count(*) AS fetches, count(*) FILTER (NOT good) AS failures FROM fetched GROUP BY site, url)
LEFT JOIN newest USING (site, url)
