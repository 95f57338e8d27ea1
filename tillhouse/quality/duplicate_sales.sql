SELECT branch_code, sale_id, customer_id, sale_date, total_amount,
       max(sale_id) OVER alike AS kept_sale_id, count(*) OVER alike AS copies
FROM branch_sale
WINDOW alike AS (PARTITION BY branch_code, customer_id, sale_date, total_amount)
QUALIFY sale_id < kept_sale_id
