WITH numbered AS (
    SELECT detail_id, row_number() OVER (ORDER BY detail_id) AS row_no FROM sales_detail
)
SELECT n.detail_id, n.row_no, (n.row_no - 1) // 5000 + 1 AS page_no, (n.row_no - 1) // 5000 * 5000 AS page_offset,
       page_end.detail_id AS after_id
FROM numbered n LEFT JOIN numbered page_end ON page_end.row_no = (n.row_no - 1) // 5000 * 5000
