WITH entries AS (
    SELECT branch_code, sale_date, modifieddate, NULL AS line_amount FROM branch_sale
    UNION ALL
    SELECT branch_code, sale_date, line.modifieddate, line_amount
    FROM branch_sale_item line JOIN branch_sale USING (branch_code, sale_id)
)
SELECT branch_code, date_trunc('month', entered)::DATE AS entry_month,
       count(*) - count(line_amount) AS sales,
       count(*) FILTER (is_late AND line_amount IS NULL) AS late_sales,
       count(line_amount) AS lines, count(line_amount) FILTER (is_late) AS late_lines,
       coalesce(sum(line_amount) FILTER (is_late), 0)::DECIMAL(20, 2) AS late_amount,
       (max(entered - sale_date) FILTER (is_late))::INT AS max_days_late
FROM (
    SELECT *, (modifieddate AT TIME ZONE 'UTC')::DATE AS entered,
           entered > date_trunc('week', sale_date)::DATE + 6 AS is_late
    FROM entries
)
GROUP BY 1, 2
