SELECT DISTINCT ON (branch_code, sale_item_id)
       branch_code, sale_item_id, sale_id, product_id, quantity, unit_price, line_amount
FROM sale_feed ANTI JOIN branch_sale_item USING (branch_code, sale_item_id)
WHERE sale_id IS NOT NULL AND sale_item_id IS NOT NULL AND customer_id IS NOT NULL
  AND product_id IS NOT NULL AND sale_date IS NOT NULL
  AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0
ORDER BY feed_id
