SELECT * REPLACE (
    TRY_CAST(rating_avg::VARCHAR AS DECIMAL(3, 2)) AS rating_avg,
    TRY_CAST(TRY_CAST(prep_time_avg_min AS DOUBLE)::VARCHAR AS DECIMAL(5, 2)) AS prep_time_avg_min,
    lower(is_active) IN ('true', '1', 'yes') AS is_active
)
FROM raw_restaurants
WHERE seq_no NOT IN (SELECT seq_no FROM all_faults WHERE source = 'restaurants')
