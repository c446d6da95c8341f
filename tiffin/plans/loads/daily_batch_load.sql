WITH files AS (
    SELECT folder::DATE AS batch_date, source, is_clean,
        is_clean AND folder = min(folder) FILTER (is_clean) OVER (PARTITION BY source, record_key) AS is_first
    FROM row_verdicts
    WHERE source NOT IN ('orders', 'tickets', 'ticket_events', 'channels', 'reason_categories')
),
closings AS (
    SELECT 'customers' AS source, end_date + 1 AS batch_date FROM customer_versions
    UNION ALL SELECT 'drivers', end_date + 1 FROM driver_versions
    UNION ALL SELECT 'agents', end_date + 1 FROM agent_versions
)
SELECT batch_date, source,
    count(*) AS rows_read,
    count(*) FILTER (is_clean) AS rows_clean,
    count(*) FILTER (NOT is_clean) AS rows_quarantined,
    count(*) FILTER (is_first) AS keys_added,
    (SELECT count(*) FROM closings c WHERE (c.source, c.batch_date) = (f.source, f.batch_date)) AS versions_closed
FROM files f
GROUP BY batch_date, source
