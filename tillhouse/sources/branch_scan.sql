SELECT table_name, branch_code, customer_id, product_id, category_id, sale_id, sale_item_id,
       name, list_price, sale_date, total_amount, quantity, unit_price, line_amount,
       rowguid, modifieddate
FROM (
    SELECT 'customer' AS table_name, customer_name AS name, * FROM branch_customer
    UNION ALL BY NAME SELECT 'category' AS table_name, category_name AS name, * FROM branch_category
    UNION ALL BY NAME SELECT 'product' AS table_name, product_name AS name, * FROM branch_product
    UNION ALL BY NAME SELECT 'product_category' AS table_name, * FROM branch_product_category
    UNION ALL BY NAME SELECT 'sale' AS table_name, * FROM branch_sale
    UNION ALL BY NAME SELECT 'sale_item' AS table_name, * FROM branch_sale_item
)
