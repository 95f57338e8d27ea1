SELECT branch_code, product_id, product_name, list_price, modifieddate FROM branch_product
