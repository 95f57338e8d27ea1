-- Lines whose product, sale and customer exist. complete_since is when the last of the four came.
-- Materializing the first two joins keeps DuckDB from pairing customers with products by branch.
WITH headers AS MATERIALIZED (
    SELECT branch_code, sale_id, sale_date, total_amount, customer_id, customer_name,
           greatest(sale.modifieddate, customer.modifieddate) AS since
    FROM branch_sale sale JOIN branch_customer customer USING (branch_code, customer_id)
), items AS MATERIALIZED (
    SELECT line.* EXCLUDE (rowguid), product_name, list_price,
           greatest(line.modifieddate, product.modifieddate) AS since
    FROM branch_sale_item line JOIN branch_product product USING (branch_code, product_id)
)
SELECT branch_code, sale_id, sale_item_id, sale_date, customer_id, customer_name, product_id,
       product_name, quantity, unit_price, list_price, line_amount, total_amount, modifieddate,
       greatest(headers.since, items.since) AS complete_since
FROM items JOIN headers USING (branch_code, sale_id)
