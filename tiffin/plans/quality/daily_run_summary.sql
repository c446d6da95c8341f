WITH loadable AS (
    SELECT 'orders' AS source, seq_no, true AS loads FROM parented_orders WHERE ready_at IS NOT NULL
    UNION ALL
    SELECT 'tickets', seq_no, true FROM parented_tickets WHERE agent_at IS NOT NULL AND order_ready_at IS NOT NULL
)
SELECT folder::DATE AS run_date,
    count(DISTINCT (source, folder)) AS files,
    count(*) AS rows_in,
    count(*) FILTER (is_clean) AS rows_valid,
    count(*) FILTER (NOT is_clean) AS rows_quarantined,
    count(loads) AS rows_loaded,
    100 * rows_valid / rows_in AS acceptance_pct,
    100 * rows_loaded / rows_in AS loaded_pct
FROM row_verdicts LEFT JOIN loadable USING (source, seq_no)
WHERE source IN ('orders', 'tickets', 'ticket_events')
GROUP BY 1
