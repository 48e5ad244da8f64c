WITH lines AS (
    SELECT d.file_path, d.line_no, string_split(d.line_text, chr(9)) AS cells,
           [regexp_replace(n, '^(条件_|结果_)', '') FOR n IN string_split(h.line_text, chr(9))] AS names,
           list_contains(names, 'brand_cnen') AS sets_brand,
           [coalesce(cells[list_position(names, n)], '')
            FOR n IN ['ymbegin', 'ymend', 'channel', 'item_id', 'brand_cnen', 'brand_cn', 'brand_en',
                      'category_1', 'category_2', 'category_3']] AS v
    FROM landing_lines d JOIN landing_lines h USING (folder, file_path)
    WHERE folder = 'rules_item' AND file_path LIKE '%.tsv' AND h.line_no = 1 AND d.line_no > 1
), rules AS (
    SELECT * FROM lines QUALIFY count(DISTINCT v[1:2]) OVER (PARTITION BY file_path) = 1
), winners AS (
    SELECT [channel, item_id, pt_ym] AS row_key, sets_brand, file_path, v
    FROM market_summary JOIN rules ON channel = v[3] AND item_id = v[4] AND pt_ym BETWEEN v[1] AND v[2]
    QUALIFY row_number() OVER (PARTITION BY row_key, sets_brand ORDER BY file_path DESC, line_no) = 1
)
SELECT item_id, pt_ym, channel,
       coalesce(b.v[5], brand_cnen) AS brand_cnen, coalesce(b.v[6], brand_cn) AS brand_cn,
       coalesce(b.v[7], brand_en) AS brand_en, coalesce(c.v[8], category_1) AS category_1,
       coalesce(c.v[9], category_2) AS category_2, coalesce(c.v[10], category_3) AS category_3,
       b.file_path AS brand_file, c.file_path AS category_file
FROM market_summary
LEFT JOIN winners b ON b.sets_brand AND b.row_key = [channel, item_id, pt_ym]
LEFT JOIN winners c ON NOT c.sets_brand AND c.row_key = [channel, item_id, pt_ym]
