SELECT branch_code, sale_id + 1 AS first_missing_id,
       lead(sale_id) OVER (PARTITION BY branch_code ORDER BY sale_id) - 1 AS last_missing_id
FROM branch_sale
QUALIFY first_missing_id <= last_missing_id
