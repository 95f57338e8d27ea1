SELECT branch_code, product_id, product_name, category_id, category_name FROM links
