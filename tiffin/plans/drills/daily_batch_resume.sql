SELECT source, start_date,
    count(*) AS versions,
    count(*) FILTER (end_date IS NULL) AS current_versions,
    coalesce(sum(end_date - start_date + 1), 0)::BIGINT AS closed_days,
    (SELECT count(*) FROM known_parents p WHERE p.source = v.source AND p.known_at::DATE = v.start_date) AS vault_rows
FROM (
    SELECT 'customers' AS source, start_date, end_date FROM customer_versions
    UNION ALL SELECT 'drivers', start_date, end_date FROM driver_versions
    UNION ALL SELECT 'agents', start_date, end_date FROM agent_versions
) v
GROUP BY source, start_date
