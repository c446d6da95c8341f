SELECT team_id, agent_id,
    count(*) AS tickets,
    avg(on_time) AS on_time_rate,
    any_value(team_rate) AS team_on_time_rate,
    median(minutes)::DOUBLE AS median_resolve_min,
    coalesce(sum(refund_amount), 0)::DECIMAL(22, 2) AS refunds
FROM (
    SELECT team_id, t.agent_id, refund_amount, date_sub('minute', t.created_at, resolved_at) AS minutes,
        (resolved_at <= sla_resolve_due_at)::INT AS on_time,
        avg(on_time) OVER (PARTITION BY team_id) AS team_rate
    FROM accepted_tickets t
    ASOF JOIN clean_agents a ON a.agent_id = t.agent_id AND a.batch_date <= t.created_at::DATE
)
GROUP BY ALL
