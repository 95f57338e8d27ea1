WITH customers AS (
    SELECT branch_code, customer_id, bool_and(delta_id IS NOT NULL) AS late_customer
    FROM (FROM branch_customer UNION ALL BY NAME FROM customer_delta)
    WHERE customer_name IS NOT NULL
    GROUP BY ALL
), products AS (
    SELECT DISTINCT ON (branch_code, product_id)
           branch_code, product_id, list_price, delta_id IS NOT NULL AS late_product
    FROM (FROM branch_product UNION ALL BY NAME FROM product_delta)
    WHERE product_name IS NOT NULL AND list_price >= 0
    ORDER BY delta_id NULLS FIRST
), sound AS MATERIALIZED (
    SELECT * FROM sale_feed JOIN customers USING (branch_code, customer_id)
    WHERE sale_id IS NOT NULL AND sale_item_id IS NOT NULL AND sale_date IS NOT NULL
      AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0
), stored AS (
    SELECT DISTINCT ON (branch_code, sale_id, sale_item_id) *
    FROM sound JOIN products USING (branch_code, product_id)
    ORDER BY late_customer OR late_product, feed_id
)
SELECT branch_code, sale_id, sale_item_id, sale_date AS full_date, customer_id, product_id,
       quantity, unit_price, list_price, line_amount
FROM stored
WHERE late_customer OR late_product
