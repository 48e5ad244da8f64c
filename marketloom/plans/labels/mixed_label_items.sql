WITH cells AS (
    SELECT CASE channel WHEN '京东' THEN 'jd' WHEN '抖音' THEN 'video' ELSE 'mall' END AS channel_group, item_id,
           unnest(['category', 'brand', 'shop']) AS label, unnest([category_1, brand_cn, shop]) AS content
    FROM market_summary
    WHERE channel IN ('淘宝', '天猫', '京东', '抖音') AND item_id <> ''
)
SELECT channel_group, item_id, label,
       count(*) FILTER (is_blank) AS blank_rows, count(*) FILTER (NOT is_blank) AS filled_rows,
       count(DISTINCT content) FILTER (NOT is_blank) AS distinct_values
FROM (SELECT *, content = '' OR label = 'brand' AND content = 'Other Brands' AS is_blank FROM cells)
GROUP BY ALL
HAVING blank_rows > 0 AND filled_rows > 0
