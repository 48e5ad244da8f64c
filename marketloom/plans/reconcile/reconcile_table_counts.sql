SELECT source_table, coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count,
       source_count = target_count AS is_equal
FROM (SELECT source_table, count(*) AS n FROM sales_detail GROUP BY ALL) s
FULL JOIN (SELECT source_table, count(*) AS n FROM detail_replica GROUP BY ALL) t USING (source_table)
