SELECT source, run_date, rule_name, column_name, failures, rows_in, failures / rows_in AS failure_rate
FROM (
    SELECT source, folder::DATE AS run_date, rule_name, column_name, count(*) AS failures
    FROM reported_faults GROUP BY ALL
)
JOIN (SELECT source, folder::DATE AS run_date, count(*) AS rows_in FROM delivered_rows GROUP BY ALL)
    USING (source, run_date)
WHERE source IN ('orders', 'tickets', 'ticket_events', 'customers', 'drivers', 'agents', 'restaurants')
