WITH months AS (
    SELECT category_1, if(channel IN ('天猫', '淘宝', '京东'), pt_ym, NULL) AS traditional,
           if(channel = '拼多多', pt_ym, NULL) AS pdd, if(channel = '抖音', pt_ym, NULL) AS video
    FROM market_summary WHERE category_1 <> '' AND NOT starts_with(category_1, 'NULL-')
), spans AS (
    SELECT category_1, [min(traditional) || '-' || max(traditional), min(pdd) || '-' || max(pdd),
                        min(video) || '-' || max(video)] AS texts
    FROM months GROUP BY category_1
)
SELECT category_1 AS index_category, cut[1] AS traditional_range, cut[2] AS pdd_range, cut[3] AS video_range
FROM (SELECT *, [if(length(t) > 50, t[:47] || '...', t) FOR t IN texts] AS cut FROM spans)
