SELECT listing_id, mark, shop_name, goods_id, goods_name, price, month_qty, update_time
FROM o2o_listings
WHERE pt_ym = '202601'
  AND listing_id::VARCHAR IN (
      SELECT regexp_replace(line_text, '^[\x00- ]+|[\x00- ]+$', '', 'g')
      FROM landing_lines WHERE folder = 'id_lists')
