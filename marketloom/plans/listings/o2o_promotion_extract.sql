SELECT c.category, listing_id, province, city, shop_id, shop_name, goods_id, goods_name,
       price, promotion_price, month_qty,
       price * month_qty AS sale_value, price * month_qty / 1000 AS sale_value000,
       promotion_price * month_qty AS promotion_value, promotion_price * month_qty / 1000 AS promotion_value000
FROM o2o_listings l,
     LATERAL (SELECT DISTINCT category FROM keyword_rules
              WHERE contains(l.goods_name, keyword1) AND contains(l.goods_name, keyword2)) c
WHERE pt_ym = '202601' AND mark = 'mt_durg'
