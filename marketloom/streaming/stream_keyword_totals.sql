SELECT mark, pt_ym, category, count(*) AS listing_count,
       coalesce(sum(month_qty), 0) AS total_qty, coalesce(sum(price * month_qty), 0) AS sale_value
FROM o2o_listings l,
     LATERAL (SELECT DISTINCT category FROM keyword_rules
              WHERE contains(l.goods_name, keyword1) AND contains(l.goods_name, keyword2))
GROUP BY ALL
