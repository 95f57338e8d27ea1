SELECT branch_code, week_start_date,
       (row_number() OVER (PARTITION BY branch_code, week_start_date
                           ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, product_name, revenue, items_qty
FROM (
    SELECT branch_code, date_trunc('week', sale_date)::DATE AS week_start_date, product_id,
           product_name, sum(line_amount)::DECIMAL(20, 2) AS revenue,
           sum(quantity)::DECIMAL(20, 3) AS items_qty
    FROM facts GROUP BY ALL
)
QUALIFY position <= 10
