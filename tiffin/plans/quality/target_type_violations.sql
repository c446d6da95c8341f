WITH limited AS (
    SELECT *,
        CASE
            WHEN column_name IN ('full_name', 'email', 'restaurant_name', 'agent_name', 'agent_email') THEN 255
            WHEN column_name = 'gender' THEN 20
            WHEN column_name IN ('price_tier', 'skill_level', 'order_id', 'order_status', 'ticket_id', 'status') THEN 50
        END AS longest,
        CASE
            WHEN column_name = 'csat_score' THEN 10
            WHEN column_name = 'prep_time_avg_min' THEN 1000
            WHEN column_name = 'avg_handle_time_min' THEN 1000000
            WHEN column_name IN ('total_amount', 'refund_amount') THEN 10000000000
        END AS too_large
    FROM required_cells ANTI JOIN all_faults USING (source, seq_no)
    WHERE source IN ('customers', 'restaurants', 'agents', 'orders', 'tickets')
)
SELECT source, seq_no, column_name, 'too_long' AS violation, length(cell)::INT AS value_length
FROM limited WHERE length(cell) > longest
UNION ALL
SELECT source, seq_no, column_name, 'out_of_range', NULL
FROM limited
WHERE coalesce(abs(TRY_CAST(TRY_CAST(cell AS DOUBLE)::VARCHAR AS DECIMAL(18, 2))), too_large) >= too_large
