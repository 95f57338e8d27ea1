WITH ones AS (
    SELECT branch_code, sale_id, product_id,
           greatest(5, count(DISTINCT sale_id) OVER (PARTITION BY branch_code) / 2000) AS needed
    FROM (SELECT DISTINCT branch_code, sale_id, product_id FROM facts)
), twos AS (
    SELECT branch_code, sale_id, more.product_id, [base.product_id, more.product_id] AS ids,
           count(*) OVER (PARTITION BY branch_code, base.product_id, more.product_id) AS n
    FROM ones base JOIN ones more USING (branch_code, sale_id)
    WHERE more.product_id > base.product_id
    QUALIFY n >= more.needed
), threes AS (
    SELECT branch_code, sale_id, more.product_id, list_append(base.ids, more.product_id) AS ids,
           count(*) OVER (PARTITION BY branch_code, base.ids, more.product_id) AS support
    FROM twos base JOIN ones more USING (branch_code, sale_id)
    WHERE more.product_id > base.product_id
    QUALIFY support >= needed
), fours AS (
    SELECT branch_code, list_append(base.ids, more.product_id) AS ids, count(*) AS support
    FROM threes base JOIN ones more USING (branch_code, sale_id)
    WHERE more.product_id > base.product_id
    GROUP BY 1, 2
    HAVING count(*) >= min(needed)
)
SELECT branch_code, array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, support
FROM (
    SELECT branch_code, ids, n AS support FROM twos
    UNION SELECT branch_code, ids, support FROM threes
    UNION SELECT branch_code, ids, support FROM fours
)
