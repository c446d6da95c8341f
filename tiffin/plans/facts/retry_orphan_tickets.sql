WITH submitted AS (
    SELECT *, (
        SELECT min(folder) + INTERVAL 6 HOUR
        FROM delivered_rows WHERE source IN ('customers', 'restaurants', 'drivers', 'agents')
    ) AS first_batch
    FROM parented_tickets
),
judged AS (
    SELECT *,
        CASE
            WHEN coalesce(order_ready_at > first_batch, true) THEN 'Missing Order'
            WHEN coalesce(agent_at > first_batch, true) THEN 'Missing Agent'
        END AS reason_before,
        CASE WHEN order_ready_at IS NULL THEN 'Missing Order' WHEN agent_at IS NULL THEN 'Missing Agent' END
            AS reason_after
    FROM submitted
)
SELECT ticket_id, order_id, reason_after IS NULL AS promoted, reason_before, reason_after,
    if(promoted, region_id, NULL) AS region_id, refund_amount
FROM judged
WHERE reason_before IS NOT NULL
