SELECT detail_id, source_table, channel, industry_id, item_id, add_date, price, qty,
       strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS pt_ym
FROM sales_detail s
WHERE coalesce(detail_id > (SELECT max(detail_id) FROM detail_replica WHERE source_table = s.source_table), true)
