WITH sales AS (
    SELECT d.*, coalesce(c.sub_id, 0) AS sub_id, add_date AT TIME ZONE 'UTC' AS sold_at,
           CASE WHEN regexp_full_match(grand_new, '[+-]?[0-9]+') THEN try_cast(grand_new AS BIGINT)
                ELSE 999999999 END AS shop_grade
    FROM sales_detail d
    LEFT JOIN category_tree c
        ON c.node_level = 'category' AND c.node_id = d.category_id AND c.industry_id = d.industry_id
    WHERE channel = 'mall' AND add_date IS NOT NULL AND category_id <> 999999999
), entries AS (
    SELECT * FROM (SELECT node_id, unnest(coefficients, recursive := true) FROM category_tree)
    WHERE site IN ('c', 'm', 'q', 'h', 's', 'w', 'z', 'a', 'l', 'e', 'k', 'n', 't', 'y', 'aa')
), weighted AS (
    SELECT sales.*,
           [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN [zk_price, coef]] AS numbers,
           coalesce(numbers[1], 0) AS discount_price, coalesce(numbers[2], 1) AS weight
    FROM sales
    LEFT JOIN entries
        ON node_id = sub_id AND grade = shop_grade AND month_key = year(sold_at) || '-' || month(sold_at)
)
SELECT source_table, industry_id, sub_id,
       CASE grand WHEN 'true' THEN '天猫' WHEN 'false' THEN '淘宝' ELSE '' END AS platform,
       strftime(sold_at, '%Y%m') AS ym, count(*) AS cnt, count(DISTINCT seller_id) AS seller_cnt,
       sum(price * qty)::DOUBLE AS val, sum(qty)::BIGINT AS vol, sum(discount_price * qty) AS zk_val,
       sum(price * qty * weight) AS val_coef, sum(qty * weight) AS vol_coef,
       sum(discount_price * qty * weight) AS zk_val_coef
FROM weighted
GROUP BY ALL
