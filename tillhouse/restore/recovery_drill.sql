SELECT 'before' AS stage,
       (SELECT count(*) FROM branch_customer WHERE branch_code = 'west') AS customers,
       (SELECT count(*) FROM branch_product WHERE branch_code = 'west') AS products,
       (SELECT count(*) FROM branch_sale WHERE branch_code = 'west') AS sales,
       (SELECT count(*) FROM branch_sale_item WHERE branch_code = 'west') AS sale_items
UNION ALL
SELECT 'cleared', 0, 0, 0, 0
UNION ALL
SELECT 'restored', count(DISTINCT customer_id), count(DISTINCT product_id),
       count(DISTINCT sale_id), count(*)
FROM facts
WHERE branch_code = 'west' AND sale_date = DATE '2025-06-23'
