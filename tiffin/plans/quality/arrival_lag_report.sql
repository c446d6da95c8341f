SELECT source, date_sub('hour', date_trunc('hour', happened), date_trunc('hour', folder_hour)) AS lag_hours,
    count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY source ORDER BY lag_hours) / sum(count(*)) OVER (PARTITION BY source)
        AS cumulative_share
FROM (
    SELECT 'orders' AS source, folder_hour, order_created_at AS happened FROM accepted_orders
    UNION ALL SELECT 'tickets', folder_hour, created_at FROM accepted_tickets
    UNION ALL SELECT 'ticket_events', min(folder_hour), arg_min(event_ts, folder_hour)::TIMESTAMP
    FROM clean_events GROUP BY event_id
)
GROUP BY 1, 2
