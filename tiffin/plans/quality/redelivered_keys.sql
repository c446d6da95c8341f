WITH copies AS (
    SELECT source, record_key, count(*) AS deliveries,
        min(folder_hour) AS first_folder, max(folder_hour) AS last_folder,
        list(record ORDER BY folder_hour) AS records
    FROM (
        SELECT 'orders' AS source, order_id AS record_key, folder_hour, to_json(t) AS record FROM clean_orders t
        UNION ALL SELECT 'tickets', ticket_id, folder_hour, to_json(t) FROM clean_tickets t
        UNION ALL SELECT 'ticket_events', event_id, folder_hour, to_json(t) FROM clean_events t
    )
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT * EXCLUDE (records), nullif(array_to_string([
    name FOR name IN json_keys(records[1])[3:]
    IF list_bool_or([(record ->> name) IS DISTINCT FROM (records[1] ->> name) FOR record IN records])
], ', '), '') AS changed_columns
FROM copies
