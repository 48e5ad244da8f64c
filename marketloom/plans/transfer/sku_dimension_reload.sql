WITH lines AS (
    SELECT d.file_path, d.line_no, string_split(d.line_text, chr(9)) AS cells,
           [coalesce(cells[list_position(string_split(h.line_text, chr(9)), n)], '')
            FOR n IN ['Id', 'CategoryId', 'Package', 'Size', 'Imported', 'CreateTime', 'SKU']] AS written,
           [regexp_replace(c, '^[\x00- ]+|[\x00- ]+$', '', 'g') FOR c IN written] AS v,
           [regexp_extract(c, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) FOR c IN v] AS whole
    FROM landing_lines d
    LEFT JOIN landing_lines h ON h.folder = d.folder AND h.file_path = d.file_path AND h.line_no = 1
    WHERE d.folder = 'sku' AND d.file_path LIKE '%.tsv' AND d.line_no > 1
)
SELECT file_path, line_no,
       coalesce(try_cast(whole[1] AS BIGINT), 0) AS sku_id, coalesce(try_cast(whole[2] AS BIGINT), 0) AS category_id,
       written[7] AS sku_name, coalesce(try_cast(whole[3] AS INT), 0) AS package_count,
       CASE WHEN regexp_full_match(v[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(v[4] AS DOUBLE)) THEN try_cast(v[4] AS DOUBLE) ELSE 0 END AS unit_size,
       lower(v[5]) IN ('true', '1', 'yes') AS imported,
       coalesce(CASE WHEN regexp_full_match(v[6], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                     THEN try_cast(v[6] || '+00' AS TIMESTAMPTZ) END,
                TIMESTAMPTZ '1970-01-01 00:00:00+00') AS create_time
FROM lines
