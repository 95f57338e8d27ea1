SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date,
       year(full_date)::INT AS year, month(full_date)::INT AS month, day(full_date)::INT AS day
FROM (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
               AS full_date
    FROM branch_sale
)
