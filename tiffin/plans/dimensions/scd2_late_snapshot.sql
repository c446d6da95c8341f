WITH late AS (
    SELECT batch_date FROM raw_drivers GROUP BY 1
    QUALIFY row_number() OVER (ORDER BY batch_date) = ceil(count(*) OVER () / 2)
),
unrepaired AS (
    SELECT driver_id, batch_date AS start_date,
        lead(batch_date) OVER (PARTITION BY driver_id ORDER BY batch_date) - 1 AS end_date
    FROM (
        SELECT * FROM clean_drivers
        WHERE batch_date <> (FROM late)
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY driver_id ORDER BY batch_date)
    )
)
SELECT driver_id, start_date,
    CASE WHEN b.driver_id IS NULL THEN 'added' WHEN a.driver_id IS NULL THEN 'removed' ELSE 'end_moved' END
        AS change_kind,
    b.end_date AS end_date_before,
    a.end_date AS end_date_after
FROM unrepaired b FULL JOIN driver_versions a USING (driver_id, start_date)
WHERE b.driver_id IS NULL OR a.driver_id IS NULL OR a.end_date IS DISTINCT FROM b.end_date
