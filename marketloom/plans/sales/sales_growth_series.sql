WITH sold AS (
    SELECT channel, category_id, date_trunc('month', add_date AT TIME ZONE 'UTC')::TIMESTAMP AS month_start,
           sum(price * qty) AS val
    FROM sales_detail
    WHERE add_date IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND category_id <> 999999999
    GROUP BY ALL
), calendar AS (
    SELECT channel, category_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM sold GROUP BY channel, category_id
)
SELECT c.channel, c.category_id, strftime(c.month_start, '%Y%m') AS ym, s.val::DECIMAL(38, 2) AS val,
       (s.val - m.val)::DOUBLE / nullif(m.val, 0)::DOUBLE AS mom,
       (s.val - y.val)::DOUBLE / nullif(y.val, 0)::DOUBLE AS yoy
FROM calendar c
LEFT JOIN sold s USING (channel, category_id, month_start)
LEFT JOIN sold m ON m.channel = c.channel AND m.category_id = c.category_id
                AND m.month_start = c.month_start - INTERVAL 1 MONTH
LEFT JOIN sold y ON y.channel = c.channel AND y.category_id = c.category_id
                AND y.month_start = c.month_start - INTERVAL 12 MONTH
