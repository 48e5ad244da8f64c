WITH bought AS (
    SELECT DISTINCT pt_ym AS ym, goods_id AS item_id, true AS in_feed FROM item_feed WHERE goods_id <> ''
), crawled AS (
    SELECT DISTINCT strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS ym, item_id, true AS in_crawl
    FROM sales_detail WHERE item_id <> '' AND add_date IS NOT NULL
)
SELECT ym, count(*) FILTER (in_feed AND in_crawl) AS in_both,
       count(*) FILTER (in_crawl IS NULL) AS feed_only, count(*) FILTER (in_feed IS NULL) AS crawl_only
FROM bought FULL JOIN crawled USING (ym, item_id)
GROUP BY ym
