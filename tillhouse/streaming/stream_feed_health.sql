SELECT branch_code, date_trunc('hour', arrival) AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS deliveries, count(*) FILTER (sound IS NOT TRUE) AS invalid,
       count(*) FILTER (sound AND sale_date < date_trunc('week', arrival)) AS late,
       coalesce(sum(line_amount) FILTER (sound), 0)::DECIMAL(20, 2) AS valid_amount
FROM (
    SELECT DISTINCT *, received_at AT TIME ZONE 'UTC' AS arrival,
           sale_id IS NOT NULL AND sale_item_id IS NOT NULL AND customer_id IS NOT NULL
               AND product_id IS NOT NULL AND sale_date IS NOT NULL
               AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0 AS sound
    FROM sale_feed
)
GROUP BY 1, 2
