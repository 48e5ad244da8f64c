SELECT * FROM detail_replica WHERE pt_ym <> '202512'
UNION ALL
SELECT detail_id, source_table, channel, industry_id, item_id, add_date, price, qty, '202512'
FROM sales_detail WHERE strftime(add_date AT TIME ZONE 'UTC', '%Y%m') = '202512'
