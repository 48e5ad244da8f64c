SELECT replace(replace(lower(key1), '（', '('), '）', ')') AS brand_key,
       value1 AS brand_cnen, value2 AS brand_cn, value3 AS brand_en,
       count(*) OVER (PARTITION BY brand_key) AS source_rows
FROM mapping_history
WHERE dict_name = 'brand'
QUALIFY row_number() OVER (PARTITION BY brand_key
                           ORDER BY create_time DESC, value1 DESC, value2 DESC, value3 DESC) = 1
