WITH grouped AS (
    SELECT *, CASE WHEN item_id = '' THEN NULL WHEN channel IN ('淘宝', '天猫') THEN 'mall'
                   WHEN channel IN ('京东', '抖音') THEN channel END AS channel_group
    FROM market_summary
), filled AS (
    SELECT pt_ym, value_rmb,
           coalesce(nullif(category_1, ''),
                    max(category_1) FILTER (channel_group IS NOT NULL AND category_1 NOT IN ('NULL-下架', 'NULL-删'))
                    OVER peers) AS category_1,
           coalesce(nullif(nullif(brand_cn, ''), 'Other Brands'),
                    max(brand_cn) FILTER (channel_group IS NOT NULL AND brand_cn NOT IN ('', 'Other Brands'))
                    OVER peers, 'Other Brands') AS brand
    FROM grouped
    WINDOW peers AS (PARTITION BY channel_group, item_id)
), brands AS (
    SELECT category_1, pt_ym, brand,
           sum(CASE WHEN isfinite(value_rmb) THEN value_rmb::VARCHAR::DECIMAL(38, 2) ELSE 0 END) AS brand_value
    FROM filled
    WHERE category_1 <> '' AND NOT starts_with(category_1, 'NULL-')
    GROUP BY ALL
)
SELECT *,
       brand_value::DOUBLE / nullif(sum(brand_value) OVER (PARTITION BY category_1, pt_ym), 0)::DOUBLE AS value_share,
       (rank() OVER (PARTITION BY category_1, pt_ym ORDER BY brand_value DESC))::INT AS brand_rank
FROM brands
