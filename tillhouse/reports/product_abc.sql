SELECT branch_code, product_id, revenue, row_number() OVER ranking AS position,
       (sum(revenue) OVER ranking)::DECIMAL(20, 2) AS running_revenue,
       CASE WHEN running_revenue - revenue < 0.80 * sum(revenue) OVER branch THEN 'A'
            WHEN running_revenue - revenue < 0.95 * sum(revenue) OVER branch THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (
    SELECT branch_code, product_id, coalesce(sum(line_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM branch_product LEFT JOIN facts USING (branch_code, product_id)
    GROUP BY ALL
)
WINDOW branch AS (PARTITION BY branch_code),
       ranking AS (PARTITION BY branch_code ORDER BY revenue DESC, product_id)
