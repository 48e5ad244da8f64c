WITH listed AS (
    SELECT * FROM market_summary WHERE category_1 <> '' AND NOT starts_with(category_1, 'NULL-') AND category_2 <> ''
)
SELECT category_1 AS index_category, 'category' AS kind, category_2 AS category, '' AS member FROM listed
UNION
SELECT category_1, 'segment', category_2, category_3 FROM listed WHERE category_3 <> ''
UNION
SELECT category_1, 'brand', category_2, brand_cnen FROM listed WHERE brand_cnen <> ''
