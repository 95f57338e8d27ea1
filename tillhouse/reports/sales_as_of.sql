WITH spans AS (
    SELECT branch_code, min(sale_date) AS opened, max(max(sale_date)) OVER () AS last_day
    FROM facts GROUP BY branch_code
), days AS (
    SELECT branch_code, unnest(generate_series(opened, last_day, INTERVAL 1 DAY))::DATE AS sale_date
    FROM spans
), daily AS (
    SELECT branch_code, sale_date, sum(line_amount) AS amount, sum(quantity) AS quantity,
           count(DISTINCT sale_id) AS sales
    FROM facts GROUP BY ALL
), newcomers AS (
    SELECT branch_code, sale_date, count(*) AS joined
    FROM (SELECT branch_code, customer_id, min(sale_date) AS sale_date FROM facts GROUP BY ALL)
    GROUP BY ALL
)
SELECT branch_code, sale_date AS as_of_date,
       (sum(amount) OVER so_far)::DECIMAL(20, 2) AS revenue,
       (sum(quantity) OVER so_far)::DECIMAL(20, 3) AS items_qty,
       (sum(sales) OVER so_far)::BIGINT AS orders, (sum(joined) OVER so_far)::BIGINT AS customers
FROM days
LEFT JOIN daily USING (branch_code, sale_date)
LEFT JOIN newcomers USING (branch_code, sale_date)
WINDOW so_far AS (PARTITION BY branch_code ORDER BY sale_date)
