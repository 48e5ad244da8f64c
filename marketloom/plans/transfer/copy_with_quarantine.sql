SELECT listing_id, pt_ym, goods_id, goods_name, price, update_time,
       if(errors = '', 'loaded', 'rejected') AS status, errors
FROM (
    SELECT *, concat_ws(',', CASE WHEN listing_id IS NULL THEN 'no_id' END,
                        CASE WHEN length(goods_name) > 255 THEN 'long_name' END,
                        CASE WHEN isnan(price) OR abs(price) >= 10000000 THEN 'bad_price' END,
                        CASE WHEN update_time IS NULL THEN 'no_time' END) AS errors
    FROM o2o_listings
)
