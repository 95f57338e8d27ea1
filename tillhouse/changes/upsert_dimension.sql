WITH winners AS (
    SELECT DISTINCT ON (branch_code, customer_id)
           branch_code, customer_id, customer_name AS new_name
    FROM customer_delta
    WHERE customer_name IS NOT NULL
    ORDER BY modifieddate DESC NULLS LAST, delta_id DESC
)
SELECT branch_code, customer_id, coalesce(new_name, known.customer_name) AS customer_name,
       CASE WHEN known.customer_name IS NULL THEN 'inserted'
            WHEN new_name <> known.customer_name THEN 'updated'
            ELSE 'unchanged'
       END AS action
FROM branch_customer known FULL JOIN winners USING (branch_code, customer_id)
