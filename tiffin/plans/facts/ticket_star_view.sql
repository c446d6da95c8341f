SELECT ticket_id, t.created_at::DATE AS created_date, total_amount AS order_amount, region_name,
    a.tracked.skill_level, team.code_name AS team_name,
    reason_name, severity_level, category.code_name AS reason_category_name,
    priority.code_name AS priority_name, channel.code_name AS channel_name, refund_amount
FROM accepted_tickets t
ASOF LEFT JOIN clean_agents a ON a.agent_id = t.agent_id AND a.batch_date <= t.created_at::DATE
LEFT JOIN accepted_orders o USING (order_id)
LEFT JOIN first_regions g ON g.region_id = o.region_id
LEFT JOIN first_reasons r USING (reason_id)
LEFT JOIN first_codes team ON team.list_name = 'teams' AND team.code_id = a.team_id
LEFT JOIN first_codes category ON category.list_name = 'reason_categories' AND category.code_id = r.reason_category_id
LEFT JOIN first_codes priority ON priority.list_name = 'priorities' AND priority.code_id = t.priority_id
LEFT JOIN first_codes channel ON channel.list_name = 'channels' AND channel.code_id = t.channel_id
