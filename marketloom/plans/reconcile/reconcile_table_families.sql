WITH s AS (
    SELECT channel, source_table,
           count(*) FILTER (strftime(add_date AT TIME ZONE 'UTC', '%Y%m') BETWEEN '202401' AND '202509') AS n
    FROM sales_detail GROUP BY ALL
), t AS (
    SELECT channel, source_table,
           count(*) FILTER (strftime(add_date AT TIME ZONE 'UTC', '%Y%m') BETWEEN '202401' AND '202509') AS n
    FROM detail_replica GROUP BY ALL
), existing AS (
    SELECT channel, if(right(source_table, 2) IN ('ty', 'hy'), right(source_table, 2), 'base') AS kind,
           if(kind = 'base', source_table, left(source_table, -2)) AS base_table,
           s.n AS source_rows, coalesce(t.n, 0) AS target_rows
    FROM s LEFT JOIN t USING (channel, source_table)
)
SELECT channel, base_table,
       concat_ws(',', if(bool_or(kind = 'base'), NULL, 'base'), if(bool_or(kind = 'ty'), NULL, 'ty'),
                 if(bool_or(kind = 'hy'), NULL, 'hy')) AS missing_variants,
       sum(source_rows)::BIGINT AS source_count, sum(target_rows)::BIGINT AS target_count,
       source_count = target_count AS is_equal
FROM existing
GROUP BY channel, base_table
