SELECT window_start, region_id,
    count(*) FILTER (NOT too_late) AS orders,
    coalesce(sum(total_amount) FILTER (NOT too_late), 0)::DECIMAL(22, 2) AS revenue,
    count(*) FILTER (too_late) AS too_late_orders
FROM (
    SELECT *, date_trunc('hour', order_created_at) AS window_start,
        folder_hour > window_start + INTERVAL 24 HOUR AS too_late
    FROM accepted_orders
)
GROUP BY ALL
