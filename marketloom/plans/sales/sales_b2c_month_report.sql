WITH sales AS (
    SELECT d.*, coalesce(c.sub_id, 0) AS sub_id,
           [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) ELSE 0 END
            FOR t IN [zk_price, vol2]] AS numbers,
           numbers[1] AS discount_price, numbers[2] AS presold
    FROM sales_detail d
    LEFT JOIN category_tree c
        ON c.node_level = 'category' AND c.node_id = d.category_id AND c.industry_id = d.industry_id
    WHERE channel = 'b2c' AND add_date IS NOT NULL AND category_id <> 999999999
)
SELECT source_table, d.industry_id, coalesce(i.node_name, '') AS industry_name,
       d.sub_id, coalesce(s.node_name, '') AS sub_name, strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS ym,
       count(*) AS cnt, count(DISTINCT lower(trim(shop, ' '))) AS shop_cnt,
       sum(price * qty)::DOUBLE AS val, sum(price * qty)::DOUBLE / 1000 AS val000, sum(qty)::BIGINT AS vol,
       sum(discount_price * qty) AS zk_val, sum(price * presold) AS pre_val, sum(presold) AS pre_vol,
       sum(discount_price * presold) AS pre_zk_val
FROM sales d
LEFT JOIN category_tree i ON i.node_level = 'industry' AND i.node_id = d.industry_id
LEFT JOIN category_tree s
    ON s.node_level = 'sub_industry' AND s.node_id = d.sub_id AND s.industry_id = d.industry_id
GROUP BY ALL
