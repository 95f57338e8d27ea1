WITH RECURSIVE people AS (
    SELECT *, row_number() OVER (ORDER BY branch_code, customer_id) AS node,
           nullif(regexp_replace(customer_name, '[\x09-\x0D ]', '', 'g'), '') AS name_key
    FROM branch_customer
), edges (origin, node) AS (
    SELECT a.node, b.node FROM people a JOIN people b USING (rowguid)
    UNION SELECT a.node, b.node FROM people a JOIN people b USING (name_key)
), reached (node, root) AS (
    SELECT node, node FROM people
    UNION
    SELECT edges.node, root FROM reached JOIN edges ON origin = reached.node AND root < edges.node
)
SELECT member.branch_code, member.customer_id, head.branch_code AS cluster_branch,
       head.customer_id AS cluster_customer_id, count(*) OVER (PARTITION BY root) AS cluster_size,
       count(DISTINCT member.branch_code) OVER (PARTITION BY root) AS branch_count
FROM people member
JOIN (SELECT node, min(root) AS root FROM reached GROUP BY node) USING (node)
JOIN people head ON head.node = root
