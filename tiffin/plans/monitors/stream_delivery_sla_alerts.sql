SELECT region_id, window_start, window_start + INTERVAL 3 HOUR AS window_end,
    count(*) AS orders,
    count(*) FILTER (duration > 45) AS late_orders,
    late_orders / count(*) AS late_rate,
    max(duration) AS worst_minutes
FROM (SELECT *, date_trunc('hour', order_created_at) - to_hours(unnest([0, 1, 2])) AS window_start FROM accepted_orders)
GROUP BY 1, 2
HAVING count(*) >= 5 AND late_orders * 2 >= count(*)
