SELECT branch_code, sale_item_id, sale_id, product_id, quantity, list_price AS unit_price,
       round(quantity::DECIMAL(24, 3) * list_price, 2)::DECIMAL(14, 2) AS line_amount
FROM branch_sale_item JOIN branch_product USING (branch_code, product_id)
