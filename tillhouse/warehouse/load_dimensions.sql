SELECT dimension,
       CASE branch_code WHEN 'west' THEN 1 WHEN 'east' THEN 2
           ELSE 2 + dense_rank() OVER (PARTITION BY branch_code IN ('west', 'east')
                                       ORDER BY branch_code)
       END AS branch_key,
       branch_code, source_id, name, list_price
FROM (
    SELECT 'product' AS dimension, branch_code, product_id AS source_id, product_name AS name,
           list_price
    FROM branch_product
    UNION ALL SELECT 'customer', branch_code, customer_id, customer_name, NULL FROM branch_customer
    UNION ALL SELECT 'category', branch_code, category_id, category_name, NULL FROM branch_category
)
