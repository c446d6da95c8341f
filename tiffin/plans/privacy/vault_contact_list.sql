SELECT customer_id, full_name, email, phone, segment_id, late_orders, late_amount, worst_minutes
FROM (
    SELECT customer_id, count(*) AS late_orders, coalesce(sum(total_amount), 0) AS late_amount,
        max(duration) AS worst_minutes
    FROM parented_orders WHERE ready_at IS NOT NULL AND duration > 45
    GROUP BY customer_id
)
JOIN (
    SELECT customer_id, arg_min(full_name, batch_date) AS full_name, arg_min(email, batch_date) AS email,
        arg_min(phone, batch_date) AS phone, arg_max(segment_id, batch_date) AS segment_id
    FROM clean_customers
    GROUP BY customer_id
) USING (customer_id)
