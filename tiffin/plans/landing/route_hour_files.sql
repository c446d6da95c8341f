WITH present AS (
    SELECT site, folder_hour, file_name FROM located_files WHERE folder_hour IS NOT NULL
),
routes AS (
    SELECT *, CASE
        WHEN file_name IN ('orders.json', 'tickets.csv') THEN 'load'
        WHEN file_name IN (
            'customers.csv', 'drivers.csv', 'agents.csv', 'restaurants.json', 'regions.csv', 'reasons.csv',
            'ticket_events.json'
        ) THEN 'validate_only'
        ELSE 'ignore'
    END AS action
    FROM present
    UNION ALL
    SELECT *, 'missing' FROM (
        SELECT site, folder_hour, unnest(['orders.json', 'tickets.csv', 'ticket_events.json']) FROM present
        EXCEPT FROM present
    )
)
SELECT site, folder_hour, file_name, if(action <> 'ignore', split_part(file_name, '.', 1), NULL) AS source, action
FROM routes
