-- Each line's fact, if it has one, and then its valid deliveries, numbered by version from 1.
SELECT *, row_number() OVER (
           PARTITION BY branch_code, sale_id, sale_item_id ORDER BY feed_id NULLS FIRST
       ) AS version
FROM (
    SELECT NULL AS feed_id, branch_code, sale_id, sale_item_id, customer_id, product_id, sale_date,
           quantity, unit_price, line_amount
    FROM facts
    UNION
    SELECT feed_id, branch_code, sale_id, sale_item_id, customer_id, product_id, sale_date,
           quantity, unit_price, line_amount
    FROM sale_feed
    SEMI JOIN branch_customer USING (branch_code, customer_id)
    SEMI JOIN branch_product USING (branch_code, product_id)
    WHERE sale_id IS NOT NULL AND sale_item_id IS NOT NULL AND customer_id IS NOT NULL
      AND product_id IS NOT NULL AND sale_date IS NOT NULL
      AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0
)
