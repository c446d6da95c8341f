SELECT sla, fact_id, due_at, met_at, date_sub('minute', due_at, met_at) AS minutes_late, owner_id
FROM (
    SELECT 'delivery' AS sla, order_id AS fact_id, order_created_at + INTERVAL 45 MINUTE AS due_at,
        delivered_at AS met_at, driver_id AS owner_id
    FROM accepted_orders WHERE delivered_at >= order_created_at + INTERVAL 46 MINUTE
    UNION ALL SELECT 'first_response', ticket_id, sla_first_due_at, first_response_at, agent_id FROM accepted_tickets
    UNION ALL SELECT 'resolution', ticket_id, sla_resolve_due_at, resolved_at, agent_id FROM accepted_tickets
)
WHERE met_at > due_at
