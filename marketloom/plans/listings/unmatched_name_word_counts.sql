WITH unmatched AS (
    SELECT row_number() OVER () AS listing_no, goods_name
    FROM o2o_listings
    WHERE NOT EXISTS (
        SELECT 1 FROM keyword_rules WHERE contains(goods_name, keyword1) AND contains(goods_name, keyword2))
)
SELECT word, count(*) AS occurrences, count(DISTINCT listing_no) AS listing_count
FROM (SELECT listing_no, unnest(regexp_split_to_array(goods_name, '[ \t\r\n]+')) AS word FROM unmatched)
WHERE word <> ''
GROUP BY word
