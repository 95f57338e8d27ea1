WITH versions AS (
    SELECT DISTINCT ON (branch_code, product_id, modifieddate)
           branch_code, product_id, modifieddate AS valid_from, list_price
    FROM (FROM branch_product UNION ALL BY NAME FROM product_delta)
    WHERE modifieddate IS NOT NULL AND list_price >= 0
    ORDER BY delta_id DESC NULLS LAST
)
SELECT feed_id, arg_max(versions.list_price, valid_from) AS as_of_price,
       any_value(product.list_price) AS loaded_price,
       (any_value(unit_price) - as_of_price)::DECIMAL(13, 2) AS price_gap
FROM sale_feed feed
LEFT JOIN branch_product product USING (branch_code, product_id)
LEFT JOIN versions
       ON versions.branch_code = feed.branch_code AND versions.product_id = feed.product_id
      AND (valid_from AT TIME ZONE 'UTC')::DATE <= sale_date
GROUP BY feed_id
