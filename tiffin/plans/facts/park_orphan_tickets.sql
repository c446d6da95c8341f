SELECT ticket_id, order_id, agent_id, folder_hour,
    order_ready_at IS NULL OR order_folder > folder_hour AS is_order_id_orphan,
    agent_at IS NULL AS is_agent_sk_orphan,
    is_order_id_orphan::INT + is_agent_sk_orphan::INT AS unmatched_fk_count,
    if(is_order_id_orphan, 'Missing Order', 'Missing Agent') AS rejection_reason
FROM parented_tickets
WHERE unmatched_fk_count > 0
