SELECT ticket_id, new_status AS status, agent_id, event_ts AS status_since,
    min(event_ts) OVER story AS first_event_at,
    count(*) OVER story AS events,
    count(*) FILTER (new_status = 'Reopened') OVER story AS reopenings,
    new_status NOT IN ('Resolved', 'Closed') AS is_open
FROM usable_events
WINDOW story AS (PARTITION BY ticket_id)
QUALIFY row_number() OVER (story ORDER BY event_ts DESC, folder_hour DESC, seq_no DESC) = 1
