SELECT ticket_id, order_id, strftime(t.created_at, '%Y%m%d')::INT AS created_date_id,
    t.region_id, restaurant_id, t.agent_id, reason_id, priority_id, channel_id, agent_sk, customer_sk, driver_sk,
    status, refund_amount,
    resolved_at <= sla_resolve_due_at AS resolved_on_time,
    date_sub('minute', t.created_at, resolved_at) AS resolve_from_creating_min,
    date_sub('minute', first_response_at, resolved_at) AS resolve_from_response_min,
    greatest(date_sub('minute', sla_resolve_due_at, resolved_at), 0) AS delay_of_resolving
FROM parented_tickets t
JOIN agent_versions a ON a.agent_id = t.agent_id AND a.end_date IS NULL
LEFT JOIN customer_versions c ON c.customer_id = t.customer_id AND c.end_date IS NULL
LEFT JOIN driver_versions d ON d.driver_id = t.driver_id AND d.end_date IS NULL
WHERE order_ready_at IS NOT NULL
