WITH lines AS (
    SELECT d.file_path, d.line_no, string_split(d.line_text, chr(9)) AS cells,
           [regexp_replace(n, '^(条件_|结果_)', '') FOR n IN string_split(h.line_text, chr(9))] AS names,
           [coalesce(cells[list_position(names, n)], '')
            FOR n IN ['brandname', 'brand_cnen', 'brand_cn', 'brand_en']] AS v
    FROM landing_lines d JOIN landing_lines h USING (folder, file_path)
    WHERE folder = 'rules_brand' AND file_path LIKE '%.tsv' AND h.line_no = 1 AND d.line_no > 1
), rules AS (
    SELECT v[1] AS brandname, v[2:4] AS labels FROM lines WHERE v[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY file_path, line_no) = 1
)
SELECT item_id, pt_ym, pt_channel, channel,
       coalesce(c.labels[1], a.labels[1], b.labels[1], brand_cnen) AS brand_cnen,
       coalesce(c.labels[2], a.labels[2], b.labels[2], brand_cn) AS brand_cn,
       coalesce(c.labels[3], a.labels[3], b.labels[3], brand_en) AS brand_en,
       CASE WHEN c.labels IS NOT NULL THEN 'c' WHEN a.labels IS NOT NULL THEN 'a'
            WHEN b.labels IS NOT NULL THEN 'b' ELSE 'none' END AS matched_by
FROM market_summary
LEFT JOIN rules c ON c.brandname = c_brand AND channel = '抖音'
LEFT JOIN rules a ON a.brandname = a_brand AND pt_channel IN ('feed_a', 'feed_b')
LEFT JOIN rules b ON b.brandname = b_brand AND pt_channel IN ('feed_a', 'feed_b')
