-- The orders and events that pass once undelivered orders and opening events are exempted.
SELECT * FROM (
    SELECT 'orders' AS source, seq_no, order_id AS record_key, folder_hour, order_status AS status FROM raw_orders
    UNION ALL SELECT 'ticket_events', seq_no, event_id, folder_hour, new_status FROM raw_ticket_events
) r
WHERE NOT EXISTS (
    SELECT 1 FROM all_faults f
    WHERE f.source = r.source AND f.seq_no = r.seq_no
        AND NOT coalesce(f.reason = 'Null: delivered_at' AND r.status IN ('Cancelled', 'Refunded'), false)
        AND NOT coalesce(f.reason = 'Null: old_status' AND r.status = 'Open', false)
)
