WITH kept AS (
    SELECT DISTINCT ON (branch_code, sale_id, product_id)
           branch_code, sale_id, round(quantity::DECIMAL(24, 3) * list_price, 2) AS amount
    FROM branch_sale_item JOIN branch_product USING (branch_code, product_id)
    ORDER BY sale_item_id
)
SELECT branch_code, sale_id, customer_id, sale_date, count(amount) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(14, 2) AS total_amount
FROM branch_sale LEFT JOIN kept USING (branch_code, sale_id)
GROUP BY ALL
