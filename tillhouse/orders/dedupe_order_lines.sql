SELECT DISTINCT ON (branch_code, sale_id, product_id)
       branch_code, sale_id, product_id, sale_item_id, quantity, unit_price, line_amount
FROM branch_sale_item
ORDER BY sale_item_id
