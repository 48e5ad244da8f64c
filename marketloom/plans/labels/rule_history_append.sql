WITH lines AS (
    SELECT folder, file_path, string_split(d.line_text, chr(9)) AS cells,
           [regexp_replace(n, '^(条件_|结果_)', '') FOR n IN string_split(h.line_text, chr(9))] AS names,
           [coalesce(cells[list_position(names, n)], '')
            FOR n IN ['channel', 'a_root', 'a_mid', 'a_sub', 'b_category2', 'brandname', 'item_id',
                      'ymbegin', 'ymend', 'brand_cnen', 'brand_cn', 'brand_en',
                      'category_1', 'category_2', 'category_3']] AS v,
           v[10:12] AS brand, v[13:15] AS category, list_contains(names, 'brand_cnen') AS sets_brand
    FROM landing_lines d LEFT JOIN (FROM landing_lines WHERE line_no = 1) h USING (folder, file_path)
    WHERE folder LIKE 'rules%' AND file_path LIKE '%.tsv' AND d.line_no > 1
), versions(dict_name, k, labels) AS (
    SELECT 'brand', ['', v[6], '', ''], brand FROM lines WHERE folder = 'rules_brand'
    UNION ALL
    SELECT 'a_category', v[1:4], category FROM lines
    WHERE folder = 'rules_category' AND v[5] = 'NULL' AND v[2] <> 'NULL'
    UNION ALL
    SELECT 'b_category', [v[1], v[5], '', ''], category FROM lines
    WHERE folder = 'rules_category' AND v[2] = 'NULL' AND v[5] <> 'NULL'
    UNION ALL
    SELECT if(sets_brand, 'item_brand', 'item_category'), [v[1], v[7], '', ''], if(sets_brand, brand, category)
    FROM lines WHERE folder = 'rules_item'
    QUALIFY count(DISTINCT v[8:9]) OVER (PARTITION BY file_path) = 1
)
SELECT * FROM mapping_history
UNION ALL
SELECT dict_name, k[1], k[2], k[3], k[4], labels[1], labels[2], labels[3], TIMESTAMPTZ '2026-02-01 00:00:00+00'
FROM versions
