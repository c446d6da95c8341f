WITH loaded AS (
    SELECT 'orders' AS source, order_id AS fact_id, order_created_at AS began, total_amount AS amount,
        order_status AS status
    FROM parented_orders WHERE ready_at IS NOT NULL
    UNION ALL
    SELECT 'tickets', ticket_id, created_at, refund_amount, status
    FROM parented_tickets WHERE agent_at IS NOT NULL AND order_ready_at IS NOT NULL
),
last_copies AS (
    SELECT * FROM (
        SELECT 'orders' AS source, order_id AS fact_id, folder_hour, seq_no, total_amount AS amount,
            order_status AS status
        FROM clean_orders
        UNION ALL SELECT 'tickets', ticket_id, folder_hour, seq_no, refund_amount, status FROM clean_tickets
    )
    QUALIFY row_number() OVER (PARTITION BY source, fact_id ORDER BY folder_hour DESC, seq_no DESC) = 1
)
SELECT source, fact_id, (year(began) * 10000 + month(began) * 100 + day(began))::INT AS date_id,
    c.folder_hour AS amended_in, f.amount AS amount_before, c.amount AS amount_after,
    f.status AS status_before, c.status AS status_after
FROM loaded f JOIN last_copies c USING (source, fact_id)
WHERE f.amount IS DISTINCT FROM c.amount OR f.status <> c.status
