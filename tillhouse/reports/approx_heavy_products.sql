SELECT branch_code, product_id, count(*) AS lines_estimate
FROM branch_sale_item
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM branch_sale_item)
