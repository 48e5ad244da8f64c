SELECT category_1 AS index_category, category_2 AS category, category_3 AS segment, brand_cnen AS brand,
       channel, pt_channel AS subchannel, pt_ym[:4] AS sale_year, pt_ym AS ym,
       coalesce(value_rmb, 0) AS sale_value, coalesce(volume, 0) AS volume,
       category_2 || '__1' AS parm_category, category_2 || '__' || category_3 AS parm_segment,
       channel || '__' || pt_channel || '__' AS parm_channelandsubchannel
FROM market_summary
WHERE category_1 <> '' AND NOT starts_with(category_1, 'NULL-')
