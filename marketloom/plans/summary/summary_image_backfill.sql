SELECT pt_ym, item_id, shop, item_name, value_rmb, volume,
       coalesce((SELECT images FROM item_feed f
                 WHERE f.pt_channel = 'jd' AND f.pt_ym = s.pt_ym AND goods_id = item_id
                   AND goods_id <> '' AND images <> ''
                 ORDER BY crawl_time DESC NULLS LAST, images DESC LIMIT 1), '') AS images
FROM market_summary s
WHERE pt_channel = 'feed_a' AND channel = '京东'
