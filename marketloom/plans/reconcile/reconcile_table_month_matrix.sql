WITH grid AS (
    SELECT source_table, strftime(month_start, '%Y%m') AS ym
    FROM (SELECT source_table FROM sales_detail UNION SELECT source_table FROM detail_replica),
         generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) months(month_start)
), s AS (
    SELECT source_table, strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS ym, count(*) AS n
    FROM sales_detail GROUP BY ALL
), t AS (
    SELECT source_table, pt_ym AS ym, count(*) AS n FROM detail_replica GROUP BY ALL
)
SELECT source_table, ym, coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count,
       source_count = target_count AS is_equal
FROM grid LEFT JOIN s USING (source_table, ym) LEFT JOIN t USING (source_table, ym)
