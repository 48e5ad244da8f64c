WITH offered AS (
    SELECT detail_id, source_table, channel, industry_id, item_id, add_date, price, qty,
           strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS pt_ym
    FROM sales_detail
)
SELECT o.*,
       CASE WHEN r.detail_id IS NULL THEN 'inserted'
            WHEN (o.source_table, o.channel, o.industry_id, o.item_id, o.add_date, o.price, o.qty, o.pt_ym)
                 IS DISTINCT FROM
                 (r.source_table, r.channel, r.industry_id, r.item_id, r.add_date, r.price, r.qty, r.pt_ym)
            THEN 'updated' ELSE 'unchanged' END AS action
FROM offered o LEFT JOIN detail_replica r ON r.detail_id = o.detail_id
UNION ALL
SELECT r.*, 'unchanged' FROM detail_replica r ANTI JOIN offered o ON r.detail_id = o.detail_id
