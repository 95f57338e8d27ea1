WITH known AS (
    SELECT branch_code FROM branch_customer UNION SELECT branch_code FROM branch_product
), judged AS (
    SELECT feed_id, branch_code, sale_id, sale_item_id, copies,
           CASE WHEN sale_id IS NULL OR sale_item_id IS NULL OR customer_id IS NULL
                     OR product_id IS NULL OR sale_date IS NULL OR quantity IS NULL
                     OR unit_price IS NULL OR line_amount IS NULL THEN 'missing_value'
                WHEN quantity <= 0 OR unit_price < 0 OR line_amount < 0 THEN 'bad_value'
                WHEN branch_code NOT IN (FROM known) THEN 'unknown_branch'
                WHEN customer_name IS NULL THEN 'unknown_customer'
                WHEN product_name IS NULL THEN 'unknown_product'
           END AS fault
    FROM (SELECT *, count(*) AS copies FROM sale_feed GROUP BY ALL)
    LEFT JOIN branch_customer USING (branch_code, customer_id)
    LEFT JOIN branch_product USING (branch_code, product_id)
)
SELECT feed_id, branch_code,
       coalesce(fault, if(feed_id = min(feed_id) OVER same_line, 'accepted', 'duplicate'))
           AS status,
       copies
FROM judged
WINDOW same_line AS (PARTITION BY fault, branch_code, sale_id, sale_item_id)
