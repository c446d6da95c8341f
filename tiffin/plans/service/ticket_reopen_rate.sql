SELECT reason_id,
    count(*) AS tickets,
    count(*) FILTER (reopenings > 0) AS reopened_tickets,
    sum(reopenings)::BIGINT AS reopen_events,
    reopened_tickets / count(*) AS reopen_rate,
    avg(date_sub('minute', created_at, settled_at)) AS avg_final_minutes
FROM (
    SELECT ticket_id, reason_id, created_at,
        count(*) FILTER (new_status = 'Reopened') AS reopenings,
        max(event_ts) FILTER (new_status IN ('Resolved', 'Closed')) AS settled_at
    FROM accepted_tickets LEFT JOIN usable_events USING (ticket_id)
    GROUP BY ALL
)
GROUP BY 1
