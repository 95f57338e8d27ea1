SELECT branch_code, sale_id, sale_item_id, sale_date AS full_date, customer_id, product_id,
       quantity, unit_price, list_price, line_amount
FROM facts
WHERE branch_code = 'west' AND sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-19'
