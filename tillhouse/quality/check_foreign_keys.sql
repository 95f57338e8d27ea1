WITH orphans (child_table, column_name, branch_code, missing_id) AS (
    SELECT 'branch_sale', 'customer_id', branch_code, customer_id
    FROM branch_sale ANTI JOIN branch_customer USING (branch_code, customer_id)
    UNION ALL
    SELECT 'branch_sale_item', 'sale_id', branch_code, sale_id
    FROM branch_sale_item ANTI JOIN branch_sale USING (branch_code, sale_id)
    UNION ALL
    SELECT 'branch_sale_item', 'product_id', branch_code, product_id
    FROM branch_sale_item ANTI JOIN branch_product USING (branch_code, product_id)
    UNION ALL
    SELECT 'branch_product_category', 'product_id', branch_code, product_id
    FROM branch_product_category ANTI JOIN branch_product USING (branch_code, product_id)
    UNION ALL
    SELECT 'branch_product_category', 'category_id', branch_code, category_id
    FROM branch_product_category ANTI JOIN branch_category USING (branch_code, category_id)
)
SELECT *, count(*) AS child_rows FROM orphans GROUP BY ALL
