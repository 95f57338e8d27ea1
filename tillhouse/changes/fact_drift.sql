WITH latest AS (
    SELECT DISTINCT ON (branch_code, sale_id, sale_item_id) * FROM sale_feed
    WHERE sale_id IS NOT NULL AND sale_item_id IS NOT NULL AND customer_id IS NOT NULL
      AND product_id IS NOT NULL AND sale_date IS NOT NULL
      AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0
    ORDER BY feed_id DESC
)
SELECT branch_code, sale_id, sale_item_id, feed_id,
       concat_ws(',', if(latest.customer_id <> facts.customer_id, 'customer_id', NULL),
                      if(latest.line_amount <> facts.line_amount, 'line_amount', NULL),
                      if(latest.product_id <> facts.product_id, 'product_id', NULL),
                      if(latest.quantity <> facts.quantity, 'quantity', NULL),
                      if(latest.sale_date <> facts.sale_date, 'sale_date', NULL),
                      if(latest.unit_price <> facts.unit_price, 'unit_price', NULL))
           AS changed_columns,
       (latest.line_amount - facts.line_amount)::DECIMAL(15, 2) AS amount_change
FROM facts JOIN latest USING (branch_code, sale_id, sale_item_id)
WHERE changed_columns <> ''
