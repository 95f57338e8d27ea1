WITH deleted AS (
    SELECT * FROM branch_sale
    WHERE branch_code = 'west' AND sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-19'
)
SELECT 'sale' AS table_name, branch_code, sale_id AS row_id, sale_id, total_amount AS amount
FROM branch_sale ANTI JOIN deleted USING (branch_code, sale_id)
UNION ALL
SELECT 'sale_item', branch_code, sale_item_id, sale_id, line_amount
FROM branch_sale_item ANTI JOIN deleted USING (branch_code, sale_id)
