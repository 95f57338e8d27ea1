SELECT branch_code, sale_id, sale_item_id,
       row_number() OVER (ORDER BY modifieddate > TIMESTAMPTZ '2025-12-16 10:00:00+00',
                                   branch_code, sale_id, sale_item_id) AS line_key
FROM branch_sale_item
