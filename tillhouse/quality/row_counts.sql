WITH held (branch_code, held_in) AS (
    SELECT branch_code, 'customer' FROM branch_customer
    UNION ALL SELECT branch_code, 'category' FROM branch_category
    UNION ALL SELECT branch_code, 'product' FROM branch_product
    UNION ALL SELECT branch_code, 'product_category' FROM branch_product_category
    UNION ALL SELECT branch_code, 'sale' FROM branch_sale
    UNION ALL SELECT branch_code, 'sale_item' FROM branch_sale_item
), expected AS (
    SELECT branch_code,
           unnest(['customer', 'category', 'product', 'product_category', 'sale', 'sale_item'])
               AS table_name
    FROM (SELECT DISTINCT branch_code FROM held)
)
SELECT expected.*, count(held_in) AS row_count
FROM expected LEFT JOIN held ON held.branch_code = expected.branch_code AND held_in = table_name
GROUP BY ALL
