SELECT DISTINCT ON (rowguid) rowguid, branch_code, customer_id, customer_name, modifieddate,
       if(delta_id IS NULL, 'old', 'new') AS origin
FROM (FROM branch_customer UNION ALL BY NAME FROM customer_delta)
WHERE rowguid IS NOT NULL
ORDER BY modifieddate DESC NULLS LAST, delta_id DESC NULLS LAST, branch_code, customer_id
