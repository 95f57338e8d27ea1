WITH delivered (table_name, branch_code, key_id, delivery, contents) AS (
    SELECT 'sale_feed', branch_code, sale_item_id, feed_id,
           [sale_id::TEXT, customer_id::TEXT, product_id::TEXT, sale_date::TEXT, quantity::TEXT,
            unit_price::TEXT, line_amount::TEXT]
    FROM sale_feed
    UNION ALL
    SELECT 'customer_delta', branch_code, customer_id, delta_id, [customer_name] FROM customer_delta
    UNION ALL
    SELECT 'product_delta', branch_code, product_id, delta_id, [product_name, list_price::TEXT]
    FROM product_delta
)
SELECT table_name, branch_code, key_id, count(*) AS row_count,
       count(DISTINCT delivery) AS delivery_count, count(DISTINCT contents) AS version_count
FROM delivered
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
