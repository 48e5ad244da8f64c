WITH terms AS (
    SELECT DISTINCT regexp_replace(keyword1, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS term FROM keyword_rules
), candidates AS MATERIALIZED (
    SELECT listing_id, goods_name, lower(goods_name) AS lowered FROM o2o_listings WHERE listing_id IS NOT NULL
)
SELECT term, listing_id, goods_name
FROM terms JOIN candidates ON contains(lowered, lower(term))
WHERE term <> ''
QUALIFY row_number() OVER (PARTITION BY term ORDER BY listing_id, goods_name) = 1
