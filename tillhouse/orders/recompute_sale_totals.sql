SELECT branch_code, sale_id, count(sale_item_id) AS line_count, sale.total_amount AS old_total,
       coalesce(sum(line_amount), 0)::DECIMAL(14, 2) AS total_amount,
       coalesce(sum(line_amount), 0) <> sale.total_amount AS changed
FROM branch_sale sale LEFT JOIN branch_sale_item USING (branch_code, sale_id)
GROUP BY branch_code, sale_id, sale.total_amount
