WITH states AS (
    SELECT site, batch_date,
        last(status ORDER BY seq_no) AS last_status,
        last(reason ORDER BY seq_no) AS last_reason,
        count(*) FILTER (status = 'failed') AS failures
    FROM batch_ledger
    GROUP BY ALL
)
SELECT site, batch_date, (row_number() OVER (PARTITION BY site ORDER BY batch_date))::INT AS run_order,
    files, last_status, last_reason, coalesce(failures, 0) AS failed_attempts
FROM (SELECT site, batch_date, count(*) AS files FROM located_files WHERE batch_date IS NOT NULL GROUP BY ALL)
LEFT JOIN states USING (site, batch_date)
WHERE last_status IS DISTINCT FROM 'complete'
