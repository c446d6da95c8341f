SELECT ticket_id, (row_number() OVER story)::INT AS step, event_id, new_status AS status, event_ts AS entered_at,
    lead(event_ts) OVER story AS left_at,
    date_sub('second', event_ts, left_at) AS seconds_in_status,
    old_status IS DISTINCT FROM lag(new_status) OVER story AS chain_broken
FROM usable_events
WINDOW story AS (PARTITION BY ticket_id ORDER BY event_ts, folder_hour, seq_no)
