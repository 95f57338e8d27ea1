WITH buyers AS (
    SELECT branch_code, customer_id,
           (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
           count(DISTINCT sale_id) AS orders, sum(line_amount)::DECIMAL(20, 2) AS revenue,
           count(*) OVER (PARTITION BY branch_code) AS n
    FROM facts GROUP BY branch_code, customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (branch ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (branch ORDER BY orders) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (branch ORDER BY revenue) - 1) // n)::INT AS m_score
FROM buyers
WINDOW branch AS (PARTITION BY branch_code)
