SELECT branch_code, sale_id, sale_item_id, sale_date AS full_date, customer_id, customer_name,
       product_id, product_name, quantity, unit_price, list_price, line_amount
FROM facts
