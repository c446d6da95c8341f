SELECT *, struct_pack(
    shift := trim(shift, e' \t\r\n'), vehicle_type := trim(vehicle_type, e' \t\r\n'),
    rating_avg, on_time_rate, cancel_rate, is_active
) AS tracked
FROM (
    SELECT * REPLACE (
        TRY_CAST(hire_date[:10] AS DATE) AS hire_date,
        TRY_CAST(rating_avg::VARCHAR AS DECIMAL(3, 2)) AS rating_avg,
        TRY_CAST(on_time_rate::VARCHAR AS DECIMAL(5, 4)) AS on_time_rate,
        TRY_CAST(cancel_rate::VARCHAR AS DECIMAL(5, 4)) AS cancel_rate,
        lower(is_active) IN ('true', '1', 'yes') AS is_active
    )
    FROM raw_drivers
    WHERE seq_no NOT IN (SELECT seq_no FROM all_faults WHERE source = 'drivers')
)
