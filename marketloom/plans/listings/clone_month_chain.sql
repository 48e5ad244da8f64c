WITH RECURSIVE steps(target, source, coefficient) AS (
    VALUES ('202509', '202508', 1.05::DOUBLE), ('202510', '202509', 1.1), ('202511', '202510', 0.9),
           ('202512', '202511', 1.2)
), patched AS (
    SELECT mark, pt_ym, pt_ym AS origin_ym, 0 AS hops, listing_id, goods_id, price, month_qty
    FROM o2o_listings WHERE goods_id IS NOT NULL
    UNION ALL
    SELECT mark, target, origin_ym, hops + 1, listing_id, goods_id, price, month_qty * coefficient
    FROM patched p JOIN steps ON source = pt_ym
    WHERE NOT EXISTS (
        SELECT 1 FROM o2o_listings l WHERE l.mark = p.mark AND l.goods_id = p.goods_id AND l.pt_ym = target)
)
SELECT * FROM patched WHERE hops > 0
