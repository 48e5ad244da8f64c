SELECT *, false AS was_inserted FROM detail_replica
UNION ALL
SELECT detail_id, source_table, channel, industry_id, item_id, add_date, price, qty,
       strftime(add_date AT TIME ZONE 'UTC', '%Y%m'), true
FROM sales_detail ANTI JOIN detail_replica USING (detail_id)
