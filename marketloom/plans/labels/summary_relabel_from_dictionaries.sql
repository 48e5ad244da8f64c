WITH keyed AS (
    SELECT *, CASE WHEN dict_name = 'brand' THEN regexp_replace(lower(key1), '[ \t\r\n]', '', 'g')
                   ELSE key1 END AS main_key,
           CASE WHEN dict_name = 'a_category' THEN [dict_name, channel, key1, key2, key3]
                WHEN dict_name IN ('item_brand', 'item_category', 'removed_item', 'price_override')
                THEN [dict_name, channel, key1] ELSE [dict_name, main_key] END AS probe
    FROM mapping_history
), entries AS (
    SELECT probe, [dict_name, value1, value2, value3] AS entry FROM keyed WHERE main_key <> ''
    QUALIFY row_number() OVER (PARTITION BY probe
                               ORDER BY create_time DESC, value1 DESC, value2 DESC, value3 DESC) = 1
), summary AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
           [['item_brand', channel, item_id], ['shop_brand', shop]]
           || [['brand', regexp_replace(lower(n), '[ \t\r\n]', '', 'g')] FOR n IN [c_brand, a_brand, b_brand]]
           || [['removed_item', channel, item_id], ['item_category', channel, item_id],
               ['a_category', channel, a_root, a_mid, a_sub], ['b_category', b_category2],
               ['b_category', b_category1], ['c_subname', c_subname], ['c_category', c_category],
               ['price_override', channel, item_id]] AS probes
    FROM market_summary
), hits AS (
    SELECT row_no, arg_min(entry, step) FILTER (step <= 5) AS b,
           arg_min(entry, step) FILTER (step BETWEEN 6 AND 12) AS c, max(entry[2]) FILTER (step = 13) AS price
    FROM (SELECT row_no, unnest(probes) AS probe, generate_subscripts(probes, 1) AS step FROM summary)
    JOIN entries USING (probe)
    GROUP BY row_no
)
SELECT item_id, pt_ym, channel,
       coalesce(b[2], brand_cnen) AS brand_cnen, coalesce(b[3], brand_cn) AS brand_cn,
       coalesce(b[4], brand_en) AS brand_en, coalesce(b[1], 'none') AS brand_source,
       coalesce(c[2], category_1) AS category_1, coalesce(c[3], category_2) AS category_2,
       coalesce(c[4], category_3) AS category_3, coalesce(c[1], 'none') AS category_source,
       CASE WHEN regexp_full_match(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(price AS DOUBLE)) AND volume IS NOT NULL
            THEN try_cast(price AS DOUBLE) * volume ELSE value_rmb END AS value_rmb
FROM summary LEFT JOIN hits USING (row_no)
