WITH source AS (
    SELECT detail_id, source_table, channel, industry_id, item_id, add_date, price, qty,
           strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS pt_ym
    FROM sales_detail WHERE add_date IS NOT NULL
), bad AS (
    SELECT source_table, pt_ym
    FROM (SELECT *, 1 AS side FROM source UNION ALL SELECT *, -1 FROM detail_replica)
    GROUP BY ALL
    HAVING sum(side) <> 0 OR sum(price * qty * side) <> 0
)
SELECT *, false AS reloaded FROM detail_replica ANTI JOIN bad USING (source_table, pt_ym)
UNION ALL
SELECT *, true FROM source SEMI JOIN bad USING (source_table, pt_ym)
