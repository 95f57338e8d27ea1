SELECT branch_code, customer_id, name_key, min(customer_id) OVER namesakes AS merged_id,
       count(*) OVER namesakes AS group_size
FROM (
    SELECT *, regexp_replace(customer_name, '[\x09-\x0D ]', '', 'g') AS name_key
    FROM branch_customer
)
WINDOW namesakes AS (PARTITION BY branch_code, name_key)
