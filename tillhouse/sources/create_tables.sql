SELECT layer, table_name,
       CASE table_name
           WHEN 'customer' THEN (SELECT count(*) FROM branch_customer WHERE branch_code = 'west')
           WHEN 'restore_log' THEN (SELECT count(*) FROM restore_log)
           ELSE 0
       END AS row_count
FROM (
    SELECT 'branch' AS layer,
           unnest(['customer', 'category', 'product', 'product_category', 'sale', 'sale_item'])
               AS table_name
    UNION ALL
    SELECT 'dwh', unnest(['dim_branch', 'dim_date', 'dim_customer', 'dim_product', 'dim_category',
                          'bridge_product_category', 'fact_sale_item', 'restore_log'])
    UNION ALL
    SELECT 'dm', unnest(['dim_week', 'fact_week_sales'])
)
