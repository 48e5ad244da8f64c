SELECT * REPLACE (
    regexp_replace(pt_channel, '[\t\r\n]', '', 'g') AS pt_channel,
    regexp_replace(item_id, '[\t\r\n]', '', 'g') AS item_id,
    regexp_replace(item_name, '[\t\r\n]', '', 'g') AS item_name,
    regexp_replace(goods_id, '[\t\r\n]', '', 'g') AS goods_id,
    regexp_replace(goods_name, '[\t\r\n]', '', 'g') AS goods_name
)
FROM (
    SELECT 'market_summary' AS table_name, pt_channel, pt_ym, item_id, item_name, value_rmb FROM market_summary
    UNION ALL BY NAME
    SELECT 'o2o_listings' AS table_name, pt_ym, listing_id, goods_id, goods_name, price, update_time FROM o2o_listings
)
WHERE pt_ym = '202512'
