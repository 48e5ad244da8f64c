WITH feed AS (
    SELECT *, [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) ELSE 0 END
               FOR t IN [sales_amount, sell_count, price_text]] AS numbers
    FROM item_feed WHERE pt_channel IN ('tmall', 'taobao')
)
SELECT pt_ym, pt_ym[:4] AS sale_year,
       CASE WHEN regexp_full_match(pt_ym, '[0-9]{6}')
            THEN pt_ym[:4] || '0' || quarter(try_strptime(pt_ym || '01', '%Y%m%d')) END AS yq,
       CASE pt_channel WHEN 'tmall' THEN '天猫' ELSE '淘宝' END AS channel,
       goods_id, title, shop_name, brand_name,
       numbers[1] AS value_rmb, numbers[1] / 1000 AS value_rmb000, numbers[2] AS volume, numbers[3] AS price,
       CASE WHEN detail_id IS NULL THEN 'feed_a' ELSE 'feed_b' END AS origin, detail_id,
       (CASE WHEN detail_id IS NULL THEN 0 WHEN amount = 0 THEN d.price * qty ELSE amount END)::DOUBLE AS b_value,
       CASE grand WHEN 'true' THEN '天猫' WHEN 'false' THEN '淘宝' ELSE '' END AS b_platform
FROM feed
LEFT JOIN sales_detail d
    ON item_id = goods_id AND item_id <> '' AND strftime(add_date AT TIME ZONE 'UTC', '%Y%m') = pt_ym
