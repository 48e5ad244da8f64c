SELECT source_table, i.node_id AS industry_id, i.node_name AS industry_name,
       s.node_id AS sub_id, s.node_name AS sub_name, seller_id,
       strftime(add_date AT TIME ZONE 'UTC', '%Y%m') AS ym,
       count(*) AS cnt, count(DISTINCT shop) AS shop_cnt,
       sum(price * qty)::DOUBLE AS val, sum(qty)::BIGINT AS vol,
       sum(price * qty)::DOUBLE / 1000 AS val000, sum(qty) / 1000 AS vol000
FROM sales_detail d
JOIN category_tree c ON c.node_level = 'category' AND c.node_id = d.category_id
JOIN category_tree i ON i.node_level = 'industry' AND i.node_id = c.industry_id
JOIN category_tree s ON s.node_level = 'sub_industry' AND s.node_id = c.sub_id AND s.industry_id = c.industry_id
GROUP BY ALL
