SELECT dict_name, channel, key1 AS item_id, value1, value2, value3, create_time,
       count(*) OVER (PARTITION BY dict_name, channel, key1) AS version_count
FROM mapping_history
WHERE dict_name IN ('item_brand', 'item_category', 'removed_item', 'price_override')
QUALIFY row_number() OVER (PARTITION BY dict_name, channel, key1
                           ORDER BY create_time DESC, value1 DESC, value2 DESC, value3 DESC) = 1
