WITH named AS (
    SELECT *, regexp_replace(product_name, '[\x09-\x0D ]', '', 'g') AS bare FROM branch_product
), mapped AS (
    SELECT branch_code, product_id, first(branch_code) OVER article AS article_branch,
           first(product_id) OVER article AS article_product_id,
           first(product_name) OVER article AS article_name, count(*) OVER article AS product_count
    FROM named
    WINDOW article AS (
        PARTITION BY bare, if(bare = '', branch_code, NULL), if(bare = '', product_id, NULL)
        ORDER BY branch_code, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT article_branch, article_product_id, article_name, product_count,
       date_trunc('week', sale_date)::DATE AS week_start_date,
       sum(line_amount)::DECIMAL(20, 2) AS revenue_total,
       sum(quantity)::DECIMAL(20, 3) AS items_qty_total,
       count(DISTINCT branch_code) AS branches_count,
       count(DISTINCT (branch_code, sale_id)) AS orders_count,
       count(DISTINCT (branch_code, customer_id)) AS customers_count
FROM facts JOIN mapped USING (branch_code, product_id)
GROUP BY ALL
