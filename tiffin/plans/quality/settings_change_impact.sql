WITH settled AS (
    -- Rows with a fault that no setting touches.
    SELECT source, seq_no FROM all_faults WHERE tier < 3 OR reason LIKE 'invalid_date%'
),
tried AS (
    SELECT c.source, c.seq_no, c.column_name, c.place, f.reason IS NOT NULL AS fails_now, CASE
        WHEN c.column_name LIKE '%email' THEN NOT regexp_full_match(cell, '[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9.-]+')
        WHEN c.column_name IN ('phone', 'driver_phone') THEN NOT regexp_full_match(cell, '0(10|11|12|13|15)[0-9]{8}')
        WHEN c.column_name = 'agent_phone' THEN NOT regexp_full_match(cell, '(10|11|12|15)[0-9]{8}')
        WHEN c.column_name = 'rating_avg' THEN TRY_CAST(cell AS DOUBLE) NOT BETWEEN 1 AND 5.5
        WHEN ends_with(c.column_name, '_rate') THEN TRY_CAST(cell AS DOUBLE) NOT BETWEEN 0 AND 1.25
        WHEN ends_with(c.column_name, '_amount') OR c.column_name = 'delivery_fee' THEN TRY_CAST(cell AS DOUBLE) < -5
    END AS fails_then
    FROM required_cells c LEFT JOIN all_faults f USING (source, seq_no, column_name)
    WHERE c.source IN ('orders', 'tickets', 'customers', 'drivers', 'agents', 'restaurants')
),
compared AS (
    SELECT source, seq_no,
        string_agg(column_name, ', ' ORDER BY place) FILTER (fails_now) AS at_fault_now,
        string_agg(column_name, ', ' ORDER BY place) FILTER (fails_then) AS at_fault_then
    FROM tried ANTI JOIN settled USING (source, seq_no)
    GROUP BY source, seq_no
),
narrowly_on_time AS (
    SELECT seq_no FROM raw_orders
    WHERE date_sub('minute', TRY_CAST(order_created_at AS TIMESTAMP), TRY_CAST(delivered_at AS TIMESTAMP))
        BETWEEN 41 AND 45
)
SELECT * FROM (
    SELECT source, seq_no, CASE
        WHEN at_fault_now IS NULL AND at_fault_then IS NOT NULL THEN 'newly_rejected'
        WHEN at_fault_now IS NOT NULL AND at_fault_then IS NULL THEN 'newly_clean'
        WHEN at_fault_now IS NULL AND source = 'orders' AND seq_no IN (FROM narrowly_on_time) THEN 'newly_late'
    END AS change, coalesce(at_fault_now, at_fault_then) AS failed_columns
    FROM compared
)
WHERE change IS NOT NULL
