SELECT region_id, hour(order_created_at)::INT AS hour_of_day,
    count(*) AS orders,
    count(*) FILTER (duration > 45) AS late_orders,
    avg((duration <= 45)::INT) AS on_time_rate,
    avg(duration) AS avg_minutes,
    list(duration ORDER BY duration)[(count(*) + 1) // 2] AS p50_minutes,
    list(duration ORDER BY duration)[(count(*) * 9 + 9) // 10] AS p90_minutes,
    max(duration) AS max_minutes
FROM accepted_orders
GROUP BY 1, 2
