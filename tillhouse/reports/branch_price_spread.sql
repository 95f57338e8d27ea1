SELECT product_name, count(DISTINCT branch_code) AS branch_count, count(*) AS product_count,
       min(list_price) AS min_price, max(list_price) AS max_price,
       first(branch_code ORDER BY list_price, branch_code) AS cheapest_branch,
       first(branch_code ORDER BY list_price DESC, branch_code) AS dearest_branch
FROM branch_product
GROUP BY product_name
HAVING branch_count >= 2
