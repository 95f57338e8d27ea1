SELECT date_trunc('week', sale_date)::DATE AS week_start, branch_code,
       sum(line_amount)::DECIMAL(16, 2) AS revenue_total,
       sum(quantity)::DECIMAL(16, 3) AS items_qty_total,
       count(DISTINCT sale_id)::INT AS orders_count,
       -- Half-up division in whole cents, because DuckDB would divide decimals as doubles.
       (((sum(total_amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)
           ::DECIMAL(16, 2) AS avg_check,
       items_qty_total::DOUBLE / orders_count AS avg_items_per_order
FROM facts
GROUP BY 1, 2
