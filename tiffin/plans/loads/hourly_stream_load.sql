WITH fates AS (
    SELECT 'orders' AS source, seq_no, ready_at IS NOT NULL AS loads FROM parented_orders
    UNION ALL
    SELECT 'tickets', seq_no, agent_at IS NOT NULL AND order_ready_at IS NOT NULL AND order_folder <= folder_hour
    FROM parented_tickets
),
judged AS (
    SELECT *, is_clean AND folder > min(folder) FILTER (is_clean) OVER (PARTITION BY source, record_key) AS is_repeat
    FROM row_verdicts LEFT JOIN fates USING (source, seq_no)
    WHERE source IN ('orders', 'tickets', 'ticket_events')
)
SELECT folder AS folder_hour, source,
    count(*) AS rows_in,
    count(*) FILTER (is_clean) AS rows_clean,
    count(*) FILTER (NOT is_clean) AS rows_rejected,
    count(*) FILTER (is_repeat) AS rows_repeated,
    count(*) FILTER (loads) AS rows_loaded,
    count(*) FILTER (NOT loads) AS rows_parked
FROM judged
GROUP BY ALL
