WITH batches AS (
    SELECT DISTINCT folder + INTERVAL 6 HOUR AS applied_at
    FROM delivered_rows WHERE source IN ('customers', 'restaurants', 'drivers', 'agents')
),
order_fates AS (
    SELECT order_id, folder_hour,
        CASE WHEN ready_at <= folder_hour THEN 'direct' WHEN ready_at > folder_hour THEN 'retried' ELSE 'parked' END
            AS outcome,
        if(ready_at <= folder_hour, folder_hour, ready_at) AS loaded_at
    FROM parented_orders
),
ticket_chances AS (
    SELECT t.ticket_id, t.folder_hour,
        t.agent_at <= t.folder_hour AND o.loaded_at <= t.folder_hour AS is_direct,
        (
            SELECT min(applied_at) FROM batches
            WHERE applied_at > t.folder_hour AND applied_at >= t.agent_at
                AND applied_at > o.folder_hour AND applied_at >= o.loaded_at
        ) AS retried_at
    FROM parented_tickets t LEFT JOIN order_fates o USING (order_id)
)
SELECT 'orders' AS source, order_id AS fact_id, folder_hour, outcome, loaded_at FROM order_fates
UNION ALL
SELECT 'tickets', ticket_id, folder_hour,
    CASE WHEN is_direct THEN 'direct' WHEN retried_at IS NOT NULL THEN 'retried' ELSE 'parked' END,
    if(is_direct, folder_hour, retried_at)
FROM ticket_chances
