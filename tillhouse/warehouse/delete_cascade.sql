WITH kept_products AS (
    SELECT branch_code, product_id FROM branch_product
    WHERE modifieddate >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION SELECT branch_code, product_id FROM facts
)
SELECT 'bridge_product_category' AS table_name, branch_code, product_id, category_id
FROM links SEMI JOIN kept_products USING (branch_code, product_id)
WHERE category_name <> 'Уценка'
UNION ALL
SELECT 'dim_product', branch_code, product_id, NULL FROM kept_products
UNION ALL
SELECT 'dim_category', branch_code, NULL, category_id FROM branch_category
WHERE category_name <> 'Уценка'
