WITH filled AS (
    SELECT DISTINCT category, mark
    FROM o2o_listings JOIN keyword_rules ON contains(goods_name, keyword1) AND contains(goods_name, keyword2)
    WHERE pt_ym = '202601'
)
SELECT c.category, m.mark, filled.category IS NULL AS is_empty
FROM (SELECT DISTINCT category FROM keyword_rules) c
CROSS JOIN (VALUES ('eleme'), ('mt_durg')) m(mark)
LEFT JOIN filled ON filled.category = c.category AND filled.mark = m.mark
