SELECT source, TRY_CAST(record_key AS BIGINT) AS record_key,
    if(max(folder) = newest, 'rejected', 'absent') AS cause,
    (max(folder) FILTER (is_clean))::DATE AS last_clean_date,
    max(folder)::DATE AS last_seen_date,
    (newest::DATE - last_clean_date)::INT AS stale_days
FROM (SELECT *, max(folder) OVER (PARTITION BY source) AS newest FROM row_verdicts)
WHERE source IN ('customers', 'drivers', 'agents', 'restaurants')
GROUP BY source, record_key, newest
HAVING last_clean_date < newest
