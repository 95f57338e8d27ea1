WITH records (table_name, branch_code, row_id, modifieddate) AS (
    SELECT 'customer', branch_code, customer_id, modifieddate FROM branch_customer
    UNION ALL SELECT 'product', branch_code, product_id, modifieddate FROM branch_product
    UNION ALL SELECT 'category', branch_code, category_id, modifieddate FROM branch_category
    UNION ALL SELECT 'sale', branch_code, sale_id, modifieddate FROM branch_sale
), uses (table_name, branch_code, row_id) AS (
    SELECT 'customer', branch_code, customer_id FROM branch_sale
    UNION ALL SELECT 'product', branch_code, product_id FROM branch_sale_item
    UNION ALL SELECT 'product', branch_code, product_id FROM branch_product_category
    UNION ALL SELECT 'category', branch_code, category_id FROM branch_product_category
    UNION ALL SELECT 'sale', branch_code, sale_id FROM branch_sale_item
)
SELECT table_name, branch_code, row_id, count(uses.row_id) AS reference_count,
       if(reference_count = 0, 'deleted', 'refused') AS outcome
FROM records LEFT JOIN uses USING (table_name, branch_code, row_id)
WHERE modifieddate < TIMESTAMPTZ '2024-07-01 00:00:00+00'
GROUP BY 1, 2, 3
