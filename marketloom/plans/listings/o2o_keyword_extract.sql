SELECT c.category, listing_id, province, city, shop_id, shop_name, category_first, goods_id, goods_name,
       price, original_price, month_qty,
       price * month_qty AS sale_value, price * month_qty / 1000 AS sale_value000, update_time
FROM o2o_listings l,
     LATERAL (SELECT DISTINCT category FROM keyword_rules
              WHERE contains(l.goods_name, keyword1) AND contains(l.goods_name, keyword2)) c
WHERE pt_ym = '202601' AND mark = 'eleme'
