SELECT *, struct_pack(
    team_id, skill_level := trim(skill_level, e' \t\r\n'), avg_handle_time_min := avg_handle_time_min,
    resolution_rate := resolution_rate, csat_score := csat_score, is_active := is_active
) AS tracked
FROM (
    SELECT * REPLACE (
        TRY_CAST(hire_date[:10] AS DATE) AS hire_date,
        TRY_CAST(TRY_CAST(avg_handle_time_min AS DOUBLE)::VARCHAR AS DECIMAL(8, 2)) AS avg_handle_time_min,
        TRY_CAST(resolution_rate::VARCHAR AS DECIMAL(5, 4)) AS resolution_rate,
        TRY_CAST(csat_score::VARCHAR AS DECIMAL(3, 2)) AS csat_score,
        lower(is_active) IN ('true', '1', 'yes') AS is_active
    )
    FROM raw_agents
    WHERE seq_no NOT IN (SELECT seq_no FROM all_faults WHERE source = 'agents')
)
