-- Links whose product and category exist. complete_since is when the last of the three came.
SELECT branch_code, product_id, product_name, list_price, category_id, category_name,
       link.modifieddate,
       greatest(link.modifieddate, product.modifieddate, category.modifieddate) AS complete_since
FROM branch_product_category link
JOIN branch_product product USING (branch_code, product_id)
JOIN branch_category category USING (branch_code, category_id)
