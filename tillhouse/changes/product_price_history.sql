WITH versions AS (
    SELECT DISTINCT ON (branch_code, product_id, modifieddate)
           branch_code, product_id, modifieddate AS valid_from, list_price
    FROM (FROM branch_product UNION ALL BY NAME FROM product_delta)
    WHERE modifieddate IS NOT NULL AND list_price >= 0
    ORDER BY delta_id DESC NULLS LAST
), openings AS (
    SELECT * FROM versions
    QUALIFY list_price IS DISTINCT FROM
        lag(list_price) OVER (PARTITION BY branch_code, product_id ORDER BY valid_from)
)
SELECT branch_code, product_id, (row_number() OVER history)::INT AS period_no, list_price,
       valid_from, lead(valid_from) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY branch_code, product_id ORDER BY valid_from)
