SELECT created_at::DATE AS created_date, priority_id, channel_id,
    count(*) AS tickets,
    count(*) FILTER (first_response_at > sla_first_due_at) AS response_breaches,
    count(*) FILTER (resolved_at > sla_resolve_due_at) AS resolution_breaches,
    avg((first_response_at <= sla_first_due_at AND resolved_at <= sla_resolve_due_at)::INT) AS compliance_rate,
    avg(date_sub('minute', created_at, resolved_at)) AS avg_resolve_min,
    avg(date_sub('minute', sla_resolve_due_at, resolved_at)) FILTER (resolved_at > sla_resolve_due_at) AS avg_delay_min
FROM accepted_tickets
GROUP BY ALL
