WITH steps AS (
    SELECT *, lag(contents) OVER line AS previous, lead(version) OVER line IS NULL AS is_last
    FROM (
        SELECT *, struct_pack(customer_id, product_id, sale_date, quantity, unit_price, line_amount)
                      AS contents
        FROM line_versions
    )
    WINDOW line AS (PARTITION BY branch_code, sale_id, sale_item_id ORDER BY version)
), booked AS (
    SELECT branch_code, date_trunc('week', day)::DATE AS week_start_date, count(*) AS n,
           sum(amount) AS amount
    FROM (
        SELECT branch_code, unnest([previous.sale_date, sale_date]) AS day,
               unnest([-previous.line_amount, line_amount]) AS amount
        FROM steps WHERE contents <> previous
    )
    GROUP BY 1, 2
), weeks AS (
    SELECT branch_code, date_trunc('week', sale_date)::DATE AS week_start_date,
           coalesce(sum(line_amount) FILTER (version = 1), 0)::DECIMAL(20, 2) AS loaded_revenue,
           coalesce(sum(line_amount) FILTER (is_last), 0)::DECIMAL(20, 2) AS revenue_total,
           coalesce(sum(quantity) FILTER (is_last), 0)::DECIMAL(20, 3) AS items_qty_total,
           count(DISTINCT sale_id) FILTER (is_last) AS orders_count,
           count(DISTINCT customer_id) FILTER (is_last) AS customers_count
    FROM steps GROUP BY 1, 2
)
SELECT branch_code, week_start_date, loaded_revenue, coalesce(n, 0) AS entries,
       coalesce(amount, 0)::DECIMAL(20, 2) AS adjustment, revenue_total, items_qty_total,
       orders_count, customers_count
FROM weeks LEFT JOIN booked USING (branch_code, week_start_date)
