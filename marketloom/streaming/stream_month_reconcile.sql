WITH s AS (
    SELECT industry_id, strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS ym, count(*) AS n, sum(price * qty) AS a
    FROM sales_detail WHERE add_date IS NOT NULL GROUP BY ALL
), t AS (
    SELECT industry_id, pt_ym AS ym, count(*) AS n, sum(price * qty) AS a FROM detail_replica GROUP BY ALL
)
SELECT industry_id, ym, coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count,
       (coalesce(s.a, 0) - coalesce(t.a, 0))::DECIMAL(38, 4) AS amount_diff,
       source_count = target_count AND amount_diff = 0 AS is_match
FROM s FULL JOIN t USING (industry_id, ym)
