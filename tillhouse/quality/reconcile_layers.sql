SELECT branch_code, count(*) AS source_lines, sum(line_amount)::DECIMAL(20, 2) AS source_amount,
       count(*) FILTER (sale_date IS NULL) AS no_sale,
       count(*) FILTER (sale_date IS NOT NULL AND customer_name IS NULL) AS no_customer,
       count(*) FILTER (customer_name IS NOT NULL AND product_name IS NULL) AS no_product,
       coalesce(sum(line_amount) FILTER (NOT kept), 0)::DECIMAL(20, 2) AS dropped_amount,
       count(*) FILTER (kept) AS fact_rows,
       coalesce(sum(line_amount) FILTER (kept), 0)::DECIMAL(20, 2) AS fact_revenue,
       count(DISTINCT date_trunc('week', sale_date)) FILTER (kept) AS mart_weeks,
       fact_revenue AS mart_revenue
FROM (
    SELECT branch_code, line_amount, sale_date, customer_name, product_name,
           customer_name IS NOT NULL AND product_name IS NOT NULL AS kept
    FROM branch_sale_item
    LEFT JOIN branch_sale USING (branch_code, sale_id)
    LEFT JOIN branch_customer USING (branch_code, customer_id)
    LEFT JOIN branch_product USING (branch_code, product_id)
)
GROUP BY branch_code
