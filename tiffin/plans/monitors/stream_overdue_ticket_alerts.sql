SELECT s.event_id, s.ticket_id, s.new_status AS started_by, s.event_ts + INTERVAL 15 MINUTE AS due_at,
    min(e.event_ts) AS stopped_at
FROM usable_events s
LEFT JOIN usable_events e
    ON e.ticket_id = s.ticket_id AND e.event_ts >= s.event_ts AND e.new_status IN ('Resolved', 'Closed')
WHERE s.new_status IN ('Open', 'Reopened')
GROUP BY ALL
HAVING coalesce(stopped_at, (SELECT max(event_ts) FROM usable_events)) > due_at
