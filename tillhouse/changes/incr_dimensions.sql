SELECT DISTINCT ON (dimension, branch_code, source_id)
       dimension, branch_code, source_id, name, list_price, delta_id IS NOT NULL AS is_new
FROM (
    SELECT 'product' AS dimension, branch_code, product_id AS source_id, product_name AS name,
           list_price, delta_id
    FROM (FROM branch_product UNION ALL BY NAME FROM product_delta)
    WHERE list_price >= 0
    UNION ALL
    SELECT 'customer', branch_code, customer_id, customer_name, NULL, delta_id
    FROM (FROM branch_customer UNION ALL BY NAME FROM customer_delta)
)
WHERE name IS NOT NULL
ORDER BY delta_id NULLS FIRST
