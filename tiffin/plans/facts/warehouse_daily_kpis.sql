WITH facts AS (
    SELECT order_date AS day, region_id, customer_id, total_amount, duration <= 45 AS delivered_on_time
    FROM parented_orders WHERE ready_at IS NOT NULL
    UNION ALL BY NAME
    SELECT created_at::DATE AS day, region_id, customer_id, refund_amount,
        resolved_at <= sla_resolve_due_at AS resolved_on_time
    FROM parented_tickets WHERE agent_at IS NOT NULL AND order_ready_at IS NOT NULL
),
calendar AS (
    SELECT min(batch_date) AS first_day, first_day + INTERVAL 5 YEAR AS last_day FROM raw_customers
)
SELECT strftime(day, '%Y%m%d')::INT AS date_id, city_id, segment_id,
    count(delivered_on_time) AS orders,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
    avg(delivered_on_time::INT) AS delivered_on_time_rate,
    count(resolved_on_time) AS tickets,
    coalesce(sum(refund_amount), 0)::DECIMAL(22, 2) AS refunds,
    avg(resolved_on_time::INT) AS resolved_on_time_rate,
    city.code_name AS city_name,
    segment.code_name AS segment_name,
    if(first_day IS NULL, NULL, dayname(day)) AS day_of_week
FROM facts f
LEFT JOIN first_regions USING (region_id)
LEFT JOIN customer_versions c ON c.customer_id = f.customer_id AND c.end_date IS NULL
LEFT JOIN first_codes city ON city.list_name = 'cities' AND city.code_id = city_id
LEFT JOIN first_codes segment ON segment.list_name = 'segments' AND segment.code_id = segment_id
LEFT JOIN calendar ON day BETWEEN first_day AND last_day
GROUP BY ALL
