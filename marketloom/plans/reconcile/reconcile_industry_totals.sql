WITH s AS (
    SELECT industry_id, count(DISTINCT source_table) AS table_count, count(*) AS n FROM sales_detail
    WHERE strftime(add_date AT TIME ZONE 'UTC', '%Y%m') BETWEEN '202401' AND '202510' GROUP BY ALL
), t AS (
    SELECT industry_id, count(*) AS n FROM detail_replica WHERE pt_ym BETWEEN '202401' AND '202510' GROUP BY ALL
)
SELECT industry_id, coalesce(table_count, 0) AS source_tables,
       coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count,
       abs(source_count - target_count) AS difference,
       CASE WHEN difference = 0 THEN 'match' WHEN target_count = 0 THEN 'target_empty'
            WHEN source_count > target_count THEN 'source_more' ELSE 'target_more' END AS status
FROM (SELECT industry_id FROM sales_detail UNION SELECT industry_id FROM detail_replica)
LEFT JOIN s USING (industry_id) LEFT JOIN t USING (industry_id)
