WITH stored AS (
    SELECT *, sale_id > min(sale_id) OVER (PARTITION BY branch_code, sale_item_id) AS moves
    FROM line_versions WHERE version = 1
), lines AS (
    SELECT *, if(moves, max(sale_item_id) OVER (PARTITION BY branch_code) + row_number() OVER (
                  PARTITION BY branch_code, moves ORDER BY sale_id, sale_item_id
              ), sale_item_id) AS new_line_id
    FROM stored
), orders AS (
    SELECT branch_code, sale_id, sale_date, customer_id, sum(line_amount) AS total,
           row_number() OVER (PARTITION BY branch_code, sale_id ORDER BY sale_date, customer_id) > 1
               AS moves
    FROM stored GROUP BY 1, 2, 3, 4
), sales AS (
    SELECT *, if(moves, max(sale_id) OVER (PARTITION BY branch_code) + row_number() OVER (
                  PARTITION BY branch_code, moves ORDER BY sale_date, sale_id, customer_id
              ), sale_id) AS new_sale_id
    FROM orders
)
SELECT branch_code, sale_id AS old_sale_id, sale_item_id AS old_sale_item_id,
       new_sale_id AS sale_id, new_line_id AS sale_item_id, sale_date, customer_id,
       total::DECIMAL(14, 2) AS total_amount, product_id, quantity, unit_price, line_amount
FROM lines JOIN sales USING (branch_code, sale_id, sale_date, customer_id)
