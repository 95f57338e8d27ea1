SELECT branch_code, category_id, category_name,
       date_trunc('week', sale_date)::DATE AS week_start_date,
       sum(line_amount)::DECIMAL(20, 2) AS revenue,
       sum(line_amount::DOUBLE / siblings) AS shared_revenue, count(DISTINCT sale_id) AS orders
FROM facts
JOIN (SELECT *, count(*) OVER (PARTITION BY branch_code, product_id) AS siblings FROM links)
    USING (branch_code, product_id)
GROUP BY ALL
