WITH batches AS (
    SELECT DISTINCT folder + INTERVAL 6 HOUR AS applied_at
    FROM delivered_rows WHERE source IN ('customers', 'restaurants', 'drivers')
),
met AS (
    SELECT *, order_id IS NOT NULL AND ready_at IS DISTINCT FROM applied_at AS stays
    FROM batches
    LEFT JOIN parented_orders ON folder_hour < applied_at AND coalesce(ready_at, 'infinity') >= applied_at
)
SELECT applied_at::DATE AS batch_date,
    count(order_id) AS parked_before,
    count(order_id) FILTER (NOT stays) AS promoted,
    count(*) FILTER (stays) AS remaining,
    coalesce(sum(total_amount) FILTER (stays), 0)::DECIMAL(22, 2) AS remaining_amount,
    min(folder_hour) FILTER (stays) AS oldest_remaining
FROM met
GROUP BY ALL
