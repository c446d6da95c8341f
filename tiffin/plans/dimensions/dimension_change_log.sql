WITH observations AS (
    SELECT 'customers' AS source, customer_id AS record_key, batch_date, 'segment_id' AS column_name,
        segment_id::VARCHAR AS new_value
    FROM clean_customers
    UNION ALL
    SELECT 'drivers', driver_id, batch_date,
        unnest(['shift', 'vehicle_type', 'rating_avg', 'on_time_rate', 'cancel_rate', 'is_active']),
        unnest([
            tracked.shift, tracked.vehicle_type, rating_avg::VARCHAR, on_time_rate::VARCHAR, cancel_rate::VARCHAR,
            is_active::VARCHAR
        ])
    FROM clean_drivers
    UNION ALL
    SELECT 'agents', agent_id, batch_date,
        unnest(['team_id', 'skill_level', 'avg_handle_time_min', 'resolution_rate', 'csat_score', 'is_active']),
        unnest([
            team_id::VARCHAR, tracked.skill_level, avg_handle_time_min::VARCHAR, resolution_rate::VARCHAR,
            csat_score::VARCHAR, is_active::VARCHAR
        ])
    FROM clean_agents
)
SELECT source, record_key, batch_date, column_name,
    lag(batch_date) OVER by_date AS previous_date,
    lag(new_value) OVER by_date AS old_value,
    new_value
FROM observations
WINDOW by_date AS (PARTITION BY source, record_key, column_name ORDER BY batch_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
