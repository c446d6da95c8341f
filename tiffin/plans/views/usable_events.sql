SELECT * REPLACE (TRY_CAST(event_ts AS TIMESTAMP) AS event_ts)
FROM raw_ticket_events
WHERE seq_no NOT IN (
    SELECT seq_no FROM all_faults
    WHERE source = 'ticket_events' AND rule_name <> 'duplicate'
        AND column_name IN ('event_id', 'ticket_id', 'new_status', 'event_ts')
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY folder_hour, seq_no) = 1
