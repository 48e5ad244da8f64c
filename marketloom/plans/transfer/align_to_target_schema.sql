SELECT coalesce(goods_id, '') AS item_id, coalesce(title, '') AS title, coalesce(shop_name, '') AS shop_name,
       '' AS district, numbers[1] AS a_price, numbers[2] AS a_qty, 0 AS stock_count,
       'item_feed' AS source_table, pt_channel, pt_ym
FROM (
    SELECT *, [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS FLOAT) ELSE 0 END
               FOR t IN [price_text, sell_count]] AS numbers
    FROM item_feed
)
