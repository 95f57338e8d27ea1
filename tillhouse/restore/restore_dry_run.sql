WITH linked AS (SELECT branch_code, count(DISTINCT category_id) AS n FROM links GROUP BY 1)
SELECT request_id, count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       coalesce(max(n), 0) AS categories, count(DISTINCT sale_id) AS sales,
       count(sale_item_id) AS sale_items, coalesce(sum(line_amount), 0)::DECIMAL(20, 2) AS revenue
FROM restore_request request
LEFT JOIN facts
       ON facts.branch_code = request.branch_code AND sale_date BETWEEN start_date AND end_date
LEFT JOIN linked ON linked.branch_code = facts.branch_code
GROUP BY request_id
