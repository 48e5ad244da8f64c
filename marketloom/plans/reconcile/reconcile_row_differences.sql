SELECT coalesce(s.detail_id, t.detail_id) AS detail_id,
       CASE WHEN coalesce(s.detail_id, t.detail_id) IS NULL THEN 'no_id'
            WHEN count(t.pt_ym) = 0 THEN 'missing'
            WHEN count(s.detail_id) = 0 THEN 'surplus'
            WHEN bool_or((s.source_table, s.channel, s.industry_id, s.item_id, s.add_date, s.price, s.qty)
                         IS DISTINCT FROM
                         (t.source_table, t.channel, t.industry_id, t.item_id, t.add_date, t.price, t.qty))
            THEN 'changed'
            WHEN count(*) > 1 THEN 'doubled' END AS finding,
       count(t.pt_ym) AS target_rows
FROM sales_detail s FULL JOIN detail_replica t ON s.detail_id = t.detail_id
GROUP BY 1
HAVING finding IS NOT NULL
