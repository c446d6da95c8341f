SELECT agent_id, start_date, agent_sk, team_id, skill_level, hire_date, avg_handle_time_min, resolution_rate,
    csat_score, is_active, end_date, end_date IS NULL AS is_current
FROM agent_versions
