WITH stored (table_name, branch_code, amount) AS (
    SELECT unnest(['branch_customer', 'dim_customer']), branch_code, NULL FROM branch_customer
    UNION ALL
    SELECT unnest(['branch_category', 'dim_category']), branch_code, NULL FROM branch_category
    UNION ALL
    SELECT unnest(['branch_product', 'dim_product']), branch_code, NULL FROM branch_product
    UNION ALL SELECT 'branch_product_category', branch_code, NULL FROM branch_product_category
    UNION ALL SELECT 'branch_sale', branch_code, total_amount FROM branch_sale
    UNION ALL SELECT 'branch_sale_item', branch_code, line_amount FROM branch_sale_item
    UNION ALL SELECT 'bridge_product_category', branch_code, NULL FROM links
    UNION ALL SELECT 'fact_sale_item', branch_code, line_amount FROM facts
    UNION ALL
    SELECT 'fact_week_sales', branch_code, sum(line_amount)
    FROM facts GROUP BY branch_code, date_trunc('week', sale_date)
), kinds (table_name, zero) AS (
    SELECT unnest(['branch_sale', 'branch_sale_item', 'fact_sale_item', 'fact_week_sales']), 0
    UNION ALL
    SELECT unnest(['branch_customer', 'branch_category', 'branch_product', 'dim_branch',
                   'branch_product_category', 'dim_customer', 'dim_product', 'dim_category',
                   'bridge_product_category']), NULL
), counted AS (
    SELECT branch_code, table_name, branch_code = 'east' AS retired,
           if(table_name = 'dim_branch', 1, count(stored.table_name)) AS n,
           coalesce(sum(amount), zero) AS amount, zero
    FROM (SELECT DISTINCT branch_code FROM stored) CROSS JOIN kinds
    LEFT JOIN stored USING (branch_code, table_name)
    GROUP BY branch_code, table_name, zero
)
SELECT branch_code, table_name, if(retired, 0, n) AS live_rows, if(retired, n, 0) AS archived_rows,
       if(retired, zero, amount)::DECIMAL(20, 2) AS live_amount,
       if(retired, amount, zero)::DECIMAL(20, 2) AS archived_amount
FROM counted
