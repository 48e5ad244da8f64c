WITH grouped AS (
    SELECT *, CASE WHEN item_id = '' THEN NULL WHEN channel IN ('淘宝', '天猫') THEN 'mall'
                   WHEN channel IN ('京东', '抖音') THEN channel END AS channel_group
    FROM market_summary
), fills AS (
    SELECT *,
           CASE WHEN channel_group IS NOT NULL AND category_1 = ''
                THEN max([category_1, category_2, category_3])
                     FILTER (category_1 NOT IN ('', 'NULL-下架', 'NULL-删')) OVER peers END AS c,
           CASE WHEN channel_group IS NOT NULL AND brand_cn IN ('', 'Other Brands')
                THEN max([brand_cn, brand_cnen, brand_en])
                     FILTER (brand_cn NOT IN ('', 'Other Brands')) OVER peers END AS b,
           CASE WHEN channel_group IS NOT NULL AND shop = '' THEN max(nullif(shop, '')) OVER peers END AS s
    FROM grouped
    WINDOW peers AS (PARTITION BY channel_group, item_id)
)
SELECT item_id, pt_ym, channel,
       coalesce(c[1], category_1) AS category_1, coalesce(c[2], category_2) AS category_2,
       coalesce(c[3], category_3) AS category_3, coalesce(b[2], brand_cnen) AS brand_cnen,
       coalesce(b[1], brand_cn) AS brand_cn, coalesce(b[3], brand_en) AS brand_en, coalesce(s, shop) AS shop,
       c IS NOT NULL AS category_filled, b IS NOT NULL AS brand_filled, s IS NOT NULL AS shop_filled
FROM fills
