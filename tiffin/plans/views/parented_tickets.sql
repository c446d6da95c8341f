-- Accepted tickets with the batch from which their agent is known, and what their order waits for.
SELECT t.*, a.known_at AS agent_at, o.ready_at AS order_ready_at, o.folder_hour AS order_folder, o.region_id
FROM accepted_tickets t
LEFT JOIN known_parents a ON a.source = 'agents' AND a.parent_id = t.agent_id
LEFT JOIN parented_orders o USING (order_id)
