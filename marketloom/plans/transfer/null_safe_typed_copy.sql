WITH cleaned AS (
    SELECT detail_id, industry_id, coalesce(category_id, 0) AS category_id,
           coalesce(add_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS add_date,
           coalesce(price, 0)::DECIMAL(12, 2) AS price, coalesce(qty, 0) AS qty,
           coalesce(amount, 0)::DECIMAL(16, 2) AS amount,
           regexp_replace(ifnull(COLUMNS(['source_table', 'channel', 'item_id', 'item_name', 'seller_id', 'shop',
                                          'zk_price', 'vol2', 'grand', 'grand_new']), ''), '[\t\r\n]', '', 'g')
    FROM sales_detail
)
SELECT detail_id, source_table, channel, industry_id, category_id, item_id, item_name, seller_id, shop,
       add_date, price, qty, amount, zk_price, vol2, grand, grand_new
FROM cleaned
