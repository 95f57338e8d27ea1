WITH items AS (
    SELECT branch_code, sale_id, product_id,
           count(*) OVER (PARTITION BY branch_code, product_id) AS baskets
    FROM (SELECT DISTINCT branch_code, sale_id, product_id FROM facts)
), pairs AS (
    SELECT branch_code, a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b USING (branch_code, sale_id)
    GROUP BY ALL
    HAVING together >= 3
)
SELECT branch_code, product_a, product_b, together, together / baskets_a AS confidence_ab,
       together / baskets_b AS confidence_ba, together * n / (baskets_a * baskets_b) AS lift
FROM pairs
JOIN (SELECT branch_code, count(DISTINCT sale_id) AS n FROM items GROUP BY 1) USING (branch_code)
WHERE product_a < product_b
