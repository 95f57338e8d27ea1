WITH days (touched, later) AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-11-19', INTERVAL 1 DAY)), false
    UNION ALL
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)), true
    FROM branch_sale
)
SELECT isoyear(touched)::INT AS iso_year, week(touched)::INT AS iso_week,
       date_trunc('week', touched)::DATE AS week_start_date,
       date_trunc('week', touched)::DATE + 6 AS week_end_date, bool_and(later) AS is_new
FROM days
GROUP BY ALL
