WITH s AS (
    SELECT source_table, strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS ym, count(*) AS n, sum(price * qty) AS a
    FROM sales_detail WHERE add_date IS NOT NULL GROUP BY ALL
), t AS (
    SELECT source_table, pt_ym AS ym, count(*) AS n, sum(price * qty) AS a FROM detail_replica GROUP BY ALL
)
SELECT source_table, ym, coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count,
       source_count - target_count AS count_diff,
       coalesce(s.a, 0)::DECIMAL(38, 4) AS source_amount, coalesce(t.a, 0)::DECIMAL(38, 4) AS target_amount,
       source_amount - target_amount AS amount_diff, count_diff = 0 AND amount_diff = 0 AS is_match
FROM s FULL JOIN t USING (source_table, ym)
