SELECT table_name, column_name, row_count - filled AS null_count, row_count
FROM (
    UNPIVOT (
        SELECT 'sale_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sale_feed
        UNION ALL BY NAME
        SELECT 'customer_delta' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM customer_delta
        UNION ALL BY NAME
        SELECT 'product_delta' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM product_delta
        UNION ALL BY NAME
        SELECT 'restore_log' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM restore_log
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
WHERE NOT ends_with(column_name, '_inserted')
