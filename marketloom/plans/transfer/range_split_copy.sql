WITH extent AS (
    SELECT min(detail_id) AS low, max(detail_id) AS high, (high::HUGEINT - low + 1) // 5 AS step
    FROM sales_detail HAVING count(*) > 0
), ranges AS (
    SELECT i::INT AS range_no, (low + i * step)::BIGINT AS lo,
           (CASE WHEN i = 4 OR step = 0 THEN high ELSE lo + step - 1 END)::BIGINT AS hi
    FROM extent, range(5) t(i) WHERE step > 0 OR i = 0
)
SELECT range_no, lo, hi, count(detail_id) AS row_count, coalesce(sum(price * qty), 0)::DECIMAL(38, 2) AS amount
FROM ranges LEFT JOIN sales_detail ON detail_id BETWEEN lo AND hi
GROUP BY ALL
