-- The sites' files with what their paths say.
SELECT *, parts[1] AS site, parts[-1] AS file_name,
    CASE WHEN regexp_full_match(path, '[^/]+/batch/\d{4}-\d\d-\d\d/[^/]+') AND parts[3] >= '0001'
        THEN TRY_CAST(parts[3] AS DATE) END AS batch_date,
    CASE WHEN regexp_full_match(path, '[^/]+/stream/\d{4}-\d\d-\d\d/([01]\d|2[0-3])/[^/]+') AND parts[3] >= '0001'
        THEN TRY_CAST(parts[3] || ' ' || parts[4] || ':00:00' AS TIMESTAMP) END AS folder_hour
FROM (SELECT *, string_split(path, '/') AS parts FROM landing_files)
