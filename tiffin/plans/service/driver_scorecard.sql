WITH cards AS (
    SELECT driver_id, d.tracked.vehicle_type, d.on_time_rate AS stated_on_time_rate,
        count(order_id) AS orders,
        avg((duration <= 45)::INT) AS observed_on_time_rate,
        avg(duration) AS avg_minutes,
        coalesce(sum(o.tickets), 0)::BIGINT AS tickets
    FROM (SELECT * FROM clean_drivers QUALIFY batch_date = max(batch_date) OVER (PARTITION BY driver_id)) d
    LEFT JOIN complained_orders o USING (driver_id)
    GROUP BY ALL
)
SELECT *,
    if(orders > 0, rank() OVER (PARTITION BY vehicle_type ORDER BY observed_on_time_rate DESC NULLS LAST), NULL)::INT
        AS punctuality_rank
FROM cards
