SELECT listing_id, pt_ym, shop_id, goods_id, goods_name, price, month_qty, update_time
FROM o2o_listings
WHERE pt_ym BETWEEN '202509' AND '202512' AND mark = 'eleme'
  AND (regexp_matches(goods_name, '软膏|喷剂|口服液') OR length(goods_id) >= 43)
