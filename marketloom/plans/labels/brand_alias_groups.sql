WITH RECURSIVE edges AS (
    SELECT DISTINCT regexp_replace(lower(key1), '[ \t\r\n]', '', 'g') AS brand_key, value1 AS label
    FROM mapping_history
    WHERE dict_name = 'brand' AND brand_key <> '' AND value1 NOT IN ('', 'Other Brands')
), neighbours AS (
    SELECT DISTINCT a.label, b.label AS other FROM edges a JOIN edges b USING (brand_key)
), reach AS (
    SELECT * FROM neighbours
    UNION
    SELECT reach.label, neighbours.other FROM reach JOIN neighbours ON neighbours.label = reach.other
), label_groups AS (
    SELECT reach.label, min(brand_key) AS group_key,
           count(DISTINCT brand_key) AS key_count, count(DISTINCT other) AS label_count
    FROM reach JOIN edges ON edges.label = reach.other
    GROUP BY reach.label
)
SELECT DISTINCT brand_key, group_key, key_count, label_count FROM edges JOIN label_groups USING (label)
