SELECT priority_id, as_of,
    count(*) AS open_tickets,
    count(*) FILTER (sla_resolve_due_at < as_of) AS overdue_tickets,
    count(*) FILTER (first_response_at > as_of) AS unanswered_tickets,
    date_sub('minute', min(created_at), as_of) AS oldest_minutes
FROM (
    SELECT *, unnest(generate_series(date_trunc('hour', created_at), resolved_at, INTERVAL 1 HOUR)) AS as_of
    FROM accepted_tickets
)
WHERE created_at <= as_of AND resolved_at > as_of
GROUP BY 1, 2
