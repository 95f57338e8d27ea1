WITH RECURSIVE items AS (
    SELECT branch_code, sale_id, product_id,
           count(*) OVER (PARTITION BY branch_code, product_id) AS baskets
    FROM (SELECT DISTINCT branch_code, sale_id, product_id FROM facts)
), pairs AS (
    SELECT branch_code, a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b USING (branch_code, sale_id)
    GROUP BY ALL
    HAVING together >= 3
), reached (branch_code, product_id, origin) AS (
    SELECT branch_code, product_id, product_id FROM items
    UNION
    SELECT reached.branch_code, product_b, origin
    FROM reached JOIN pairs ON pairs.branch_code = reached.branch_code AND product_a = product_id
    WHERE together * 10 >= greatest(baskets_a, baskets_b) AND origin < product_b
)
SELECT branch_code, product_id, min(origin) AS group_id,
       count(*) OVER (PARTITION BY branch_code, group_id) AS group_size
FROM reached
GROUP BY branch_code, product_id
