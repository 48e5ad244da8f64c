WITH lines AS (
    SELECT d.file_path, d.line_no, string_split(d.line_text, chr(9)) AS cells,
           [regexp_replace(n, '^(条件_|结果_)', '') FOR n IN string_split(h.line_text, chr(9))] AS names,
           [coalesce(cells[list_position(names, n)], '')
            FOR n IN ['channel', 'a_root', 'a_mid', 'a_sub', 'b_category2',
                      'category_1', 'category_2', 'category_3']] AS v
    FROM landing_lines d JOIN landing_lines h USING (folder, file_path)
    WHERE folder = 'rules_category' AND file_path LIKE '%.tsv' AND h.line_no = 1 AND d.line_no > 1
), path_rules AS (
    SELECT v[1:4] AS rule_key, v[6:8] AS labels FROM lines WHERE v[5] = 'NULL' AND v[2] <> 'NULL'
    QUALIFY row_number() OVER (PARTITION BY rule_key ORDER BY file_path, line_no) = 1
), name_rules AS (
    SELECT [v[1], v[5]] AS rule_key, v[6:8] AS labels FROM lines WHERE v[2] = 'NULL' AND v[5] <> 'NULL'
    QUALIFY row_number() OVER (PARTITION BY rule_key ORDER BY file_path, line_no) = 1
)
SELECT item_id, pt_ym, pt_channel, channel,
       coalesce(p.labels[1], n2.labels[1], n1.labels[1], category_1) AS category_1,
       coalesce(p.labels[2], n2.labels[2], n1.labels[2], category_2) AS category_2,
       coalesce(p.labels[3], n2.labels[3], n1.labels[3], category_3) AS category_3,
       CASE WHEN p.labels IS NOT NULL THEN 'path' WHEN n2.labels IS NOT NULL THEN 'name2'
            WHEN n1.labels IS NOT NULL THEN 'name1' ELSE 'none' END AS matched_by
FROM market_summary
LEFT JOIN path_rules p ON p.rule_key = [channel, a_root, a_mid, a_sub]
LEFT JOIN name_rules n2 ON n2.rule_key = [channel, b_category2] AND channel IN ('淘宝', '天猫')
LEFT JOIN name_rules n1 ON n1.rule_key = [channel, b_category1] AND channel IN ('淘宝', '天猫')
