SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_id,
    o.customer_id, customer_sk, restaurant_id, o.driver_id, driver_sk, o.region_id,
    date_trunc('second', order_created_at) AS order_time,
    date_trunc('second', delivered_at) AS delivery_time,
    total_amount AS order_amount, order_status AS status,
    duration AS delivery_duration_min, duration <= 45 AS is_on_time
FROM parented_orders o
JOIN customer_versions c ON c.customer_id = o.customer_id AND c.end_date IS NULL
JOIN driver_versions d ON d.driver_id = o.driver_id AND d.end_date IS NULL
WHERE ready_at IS NOT NULL
