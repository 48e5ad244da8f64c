WITH keyed AS (
    SELECT dict_name,
           CASE WHEN dict_name IN ('brand', 'shop_brand', 'b_category', 'c_category', 'c_subname') THEN ''
                ELSE channel END AS channel,
           CASE WHEN dict_name = 'brand' THEN regexp_replace(lower(key1), '[ \t\r\n]', '', 'g')
                ELSE key1 END AS key1,
           CASE WHEN dict_name = 'a_category' THEN key2 ELSE '' END AS key2,
           CASE WHEN dict_name = 'a_category' THEN key3 ELSE '' END AS key3,
           value1, value2, value3, create_time
    FROM mapping_history
    WHERE dict_name IN ('brand', 'shop_brand', 'b_category', 'a_category',
                        'item_brand', 'item_category', 'removed_item', 'price_override')
       OR dict_name IN ('c_category', 'c_subname') AND key1 <> ''
)
SELECT * FROM keyed
QUALIFY row_number() OVER (PARTITION BY dict_name, channel, key1, key2, key3
                           ORDER BY create_time DESC, value1 DESC, value2 DESC, value3 DESC) = 1
