WITH members AS (
    SELECT branch_code, customer_id, date_trunc('month', min(sale_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY branch_code, cohort_month) AS cohort_size
    FROM facts GROUP BY branch_code, customer_id
)
SELECT branch_code, cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       sum(line_amount)::DECIMAL(20, 2) AS revenue, active_customers / cohort_size AS retention
FROM facts JOIN members USING (branch_code, customer_id)
GROUP BY 1, 2, 3, 4
