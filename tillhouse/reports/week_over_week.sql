WITH traded AS (
    SELECT branch_code, date_trunc('week', sale_date)::DATE AS monday, sum(line_amount) AS amount
    FROM facts GROUP BY ALL
), mondays AS (
    SELECT branch_code,
           unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS monday
    FROM traded GROUP BY branch_code
), weeks AS (
    SELECT branch_code, isoyear(monday)::INT AS iso_year, week(monday)::INT AS iso_week,
           coalesce(amount, 0)::DECIMAL(20, 2) AS revenue
    FROM mondays LEFT JOIN traded USING (branch_code, monday)
)
SELECT this.*, lag(this.revenue) OVER in_order AS previous_revenue,
       this.revenue::DOUBLE / nullif(previous_revenue, 0)::DOUBLE AS week_ratio,
       earlier.revenue AS last_year_revenue,
       (sum(this.revenue) OVER (in_order ROWS 3 PRECEDING))::DECIMAL(20, 2) AS four_week_revenue
FROM weeks this
LEFT JOIN weeks earlier
       ON earlier.branch_code = this.branch_code AND earlier.iso_week = this.iso_week
      AND earlier.iso_year = this.iso_year - 1
WINDOW in_order AS (PARTITION BY this.branch_code ORDER BY this.iso_year, this.iso_week)
