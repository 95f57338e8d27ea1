WITH slice AS (
    SELECT * FROM facts
    WHERE branch_code = 'west' AND sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-19'
), west_links AS (
    SELECT * FROM links WHERE branch_code = 'west' AND EXISTS (FROM slice)
)
SELECT table_name, customer_id, product_id, category_id, sale_id, sale_item_id,
       name, list_price, sale_date, total_amount, quantity, unit_price, line_amount
FROM (
    SELECT DISTINCT 'customer' AS table_name, customer_id, customer_name AS name FROM slice
    UNION ALL BY NAME
    SELECT DISTINCT 'product' AS table_name, product_id, product_name AS name, list_price FROM slice
    UNION ALL BY NAME
    SELECT DISTINCT 'category' AS table_name, category_id, category_name AS name FROM west_links
    UNION ALL BY NAME
    SELECT 'product_category' AS table_name, product_id, category_id
    FROM west_links SEMI JOIN slice USING (product_id)
    UNION ALL BY NAME
    SELECT 'sale' AS table_name, sale_id, customer_id, sale_date,
           sum(line_amount)::DECIMAL(14, 2) AS total_amount
    FROM slice GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sale_item' AS table_name, sale_item_id, sale_id, product_id, quantity, unit_price,
           line_amount
    FROM slice
)
