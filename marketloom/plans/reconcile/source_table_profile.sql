SELECT source_table, count(*) AS row_count, coalesce(sum(price), 0)::DECIMAL(38, 2) AS price_sum,
       coalesce(sum(qty), 0)::BIGINT AS qty_sum, min(detail_id) AS min_id, max(detail_id) AS max_id,
       coalesce(string_agg(DISTINCT ym, ',' ORDER BY ym), '') AS month_list
FROM (SELECT *, strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS ym FROM sales_detail)
GROUP BY source_table
