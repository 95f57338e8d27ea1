SELECT 'sale_feed' AS table_name, feed_id AS delivery_id, 'quantity' AS column_name, branch_code,
       quantity::DECIMAL(15, 3) AS bad_value
FROM sale_feed WHERE quantity <= 0
UNION
SELECT 'sale_feed', feed_id, 'unit_price', branch_code, unit_price
FROM sale_feed WHERE unit_price < 0
UNION
SELECT 'sale_feed', feed_id, 'line_amount', branch_code, line_amount
FROM sale_feed WHERE line_amount < 0
UNION
SELECT 'product_delta', delta_id, 'list_price', branch_code, list_price
FROM product_delta WHERE list_price < 0
