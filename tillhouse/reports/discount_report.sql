SELECT branch_code, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       count(*) AS line_count, count(*) FILTER (unit_price < list_price) AS below_list,
       count(*) FILTER (unit_price > list_price) AS above_list,
       sum(line_amount)::DECIMAL(20, 2) AS revenue,
       sum(round(quantity::DECIMAL(24, 3) * list_price, 2))::DECIMAL(20, 2) AS list_value,
       (list_value - revenue)::DECIMAL(20, 2) AS discount,
       discount::DOUBLE / nullif(list_value, 0)::DOUBLE AS discount_rate
FROM facts
GROUP BY 1, 2, 3
