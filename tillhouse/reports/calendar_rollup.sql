SELECT CASE grouping(y, m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all'
       END AS level,
       branch_code, y::INT AS year, m::INT AS month, d::INT AS day,
       sum(line_amount)::DECIMAL(20, 2) AS revenue, sum(quantity)::DECIMAL(20, 3) AS items_qty,
       count(DISTINCT (branch_code, sale_id)) AS orders,
       count(DISTINCT (branch_code, customer_id)) AS customers,
       -- Half-up division in whole cents, because DuckDB would divide decimals as doubles.
       (((revenue * 200)::BIGINT + orders) // (2 * orders) * 0.01)::DECIMAL(16, 2) AS avg_check
FROM (SELECT *, year(sale_date) AS y, month(sale_date) AS m, day(sale_date) AS d FROM facts)
GROUP BY ROLLUP (branch_code), ROLLUP (y, m, d)
HAVING count(*) > 0
