SELECT site, folder_hour,
    min(modified_at) AS created_at,
    max(modified_at) + INTERVAL 3 SECOND AS ready_at,
    count(*) AS files,
    sum(strlen(content))::BIGINT AS total_bytes
FROM located_files
WHERE folder_hour IS NOT NULL
GROUP BY ALL
HAVING min(modified_at) >= TIMESTAMP '2026-01-29'
