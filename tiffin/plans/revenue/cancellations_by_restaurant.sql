SELECT restaurant_id,
    count(*) AS orders,
    count(*) FILTER (order_status = 'Cancelled') AS cancelled,
    count(*) FILTER (order_status = 'Refunded') AS refunded,
    coalesce(sum(stored) FILTER (order_status IN ('Cancelled', 'Refunded')), 0)::DECIMAL(22, 2) AS lost_revenue,
    cancelled / count(*) AS cancel_rate
FROM (
    SELECT *, TRY_CAST(total_amount::VARCHAR AS DECIMAL(12, 2)) AS stored
    FROM raw_orders
    WHERE seq_no IN (SELECT seq_no FROM relaxed_rows WHERE source = 'orders')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY folder_hour) = 1
)
GROUP BY 1
