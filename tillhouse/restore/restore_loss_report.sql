WITH lost (table_name, branch_code, row_id, category_id) AS (
    SELECT 'product_category', branch_code, product_id, category_id
    FROM branch_product_category
    ANTI JOIN (FROM links SEMI JOIN facts USING (branch_code, product_id))
        USING (branch_code, product_id, category_id)
    UNION ALL
    SELECT 'customer', branch_code, customer_id, NULL
    FROM branch_customer ANTI JOIN facts USING (branch_code, customer_id)
    UNION ALL
    SELECT 'product', branch_code, product_id, NULL
    FROM branch_product ANTI JOIN facts USING (branch_code, product_id)
    UNION ALL
    SELECT 'category', branch_code, category_id, NULL
    FROM branch_category
    ANTI JOIN (FROM links SEMI JOIN facts USING (branch_code)) USING (branch_code, category_id)
    UNION ALL
    SELECT 'sale', branch_code, sale_id, NULL
    FROM branch_sale ANTI JOIN facts USING (branch_code, sale_id)
    UNION ALL
    SELECT 'sale_item', branch_code, sale_item_id, NULL
    FROM branch_sale_item ANTI JOIN facts USING (branch_code, sale_item_id)
)
SELECT *, 'lost' AS problem, NULL::DECIMAL(20, 2) AS amount_change FROM lost
UNION ALL
SELECT 'sale', branch_code, sale_id, NULL, 'total_changed',
       (sum(line_amount) - total_amount)::DECIMAL(20, 2)
FROM facts
GROUP BY branch_code, sale_id, total_amount
HAVING sum(line_amount) <> total_amount
