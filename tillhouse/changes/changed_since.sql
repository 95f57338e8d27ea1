WITH marks (table_name, branch_code, mark) AS (
    SELECT 'customer_delta', branch_code, max(modifieddate) FROM branch_customer GROUP BY 2
    UNION ALL SELECT 'product_delta', branch_code, max(modifieddate) FROM branch_product GROUP BY 2
    UNION ALL SELECT 'sale_feed', branch_code, max(modifieddate) FROM branch_sale_item GROUP BY 2
), deliveries (table_name, delivery_id, branch_code, modifieddate) AS (
    SELECT 'customer_delta', delta_id, branch_code, modifieddate FROM customer_delta
    UNION SELECT 'product_delta', delta_id, branch_code, modifieddate FROM product_delta
    UNION SELECT 'sale_feed', feed_id, branch_code, modifieddate FROM sale_feed
)
SELECT deliveries.*, max(modifieddate) OVER (PARTITION BY table_name, branch_code) AS next_mark
FROM deliveries LEFT JOIN marks USING (table_name, branch_code)
WHERE mark IS NULL OR modifieddate > mark
