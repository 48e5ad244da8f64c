SELECT detail_id, channel, industry_id, source_table AS table_name, item_id, item_name, add_date, price, qty,
       CASE WHEN regexp_full_match(zk_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(zk_price AS DECIMAL(12, 2)) END AS zk_price
FROM sales_detail
WHERE right(source_table, 2) IN ('ty', 'hy')
  AND add_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND add_date < TIMESTAMPTZ '2025-11-01 00:00:00+00'
