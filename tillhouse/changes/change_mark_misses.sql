WITH marked AS (
    SELECT *, max(modifieddate) OVER earlier_days AS mark,
           mark IS NOT NULL AND (modifieddate > mark) IS NOT TRUE AS hidden
    FROM (SELECT DISTINCT *, (received_at AT TIME ZONE 'UTC')::DATE AS received_date FROM sale_feed)
    WINDOW earlier_days AS (
        PARTITION BY branch_code ORDER BY received_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT branch_code, received_date, mark, count(*) AS deliveries, count(*) FILTER (hidden) AS missed,
       coalesce(sum(line_amount) FILTER (hidden), 0)::DECIMAL(20, 2) AS missed_amount
FROM marked
GROUP BY ALL
