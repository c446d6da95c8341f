-- Every rule that every row breaks, with the tier in which it is checked and its place among the reasons.
WITH read AS (
    SELECT *,
        TRY_CAST(cell AS DOUBLE) AS amount,
        source IN ('orders', 'tickets', 'ticket_events') AS is_hourly,
        regexp_matches(column_name, '_(at|ts|date)$') AND column_name <> 'updated_at' AND NOT (
            regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            AND cell NOT LIKE '0000%' AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL
        ) AS is_bad_time
    FROM required_cells
),
judged AS (
    SELECT *, CASE
        WHEN cell IS NULL THEN 'Null: {}'
        WHEN is_bad_time THEN if(is_hourly, 'dtype_fail:{}(datetime64[ns])', 'invalid_date:{}')
        WHEN column_name IN ('avg_handle_time_min', 'prep_time_avg_min')
            AND NOT regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'dtype_fail:{}(int64)'
        WHEN column_name IN ('is_active', 'priority_support')
            AND lower(cell) NOT IN ('true', '1', 'yes', 'false', '0', 'no') THEN 'dtype_fail:{}(bool)'
        WHEN column_name LIKE '%email'
            AND NOT regexp_full_match(cell, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+') THEN 'email_invalid:{}'
        WHEN column_name IN ('phone', 'driver_phone')
            AND NOT regexp_full_match(cell, '01[0125]\d{8}') THEN 'phone_invalid:{}'
        WHEN column_name = 'agent_phone' AND NOT regexp_full_match(cell, '0?1[0125]\d{8}') THEN 'phone_invalid:{}'
        WHEN column_name = 'rating_avg' AND amount NOT BETWEEN 0 AND 5 THEN 'rating_out_of_range:{}(0.0-5.0)'
        WHEN ends_with(column_name, '_rate') AND amount NOT BETWEEN 0 AND 1 THEN 'rate_out_of_range:{}(0.0-1.0)'
        WHEN (ends_with(column_name, '_amount') OR column_name = 'delivery_fee') AND amount < 0
            THEN 'negative_amount:{}'
    END AS wording
    FROM read
)
SELECT source, seq_no, folder, column_name, replace(wording, '{}', column_name) AS reason,
    CASE WHEN cell IS NULL THEN 1 WHEN wording LIKE 'dtype%' THEN 2 ELSE 3 END AS tier,
    ['missing', 'type', 'business'][tier] AS rule_name,
    if(tier < 3, place, list_position([
        'email', 'agent_email', 'phone', 'driver_phone', 'agent_phone', 'rating_avg', 'on_time_rate', 'cancel_rate',
        'resolution_rate', 'order_amount', 'total_amount', 'delivery_fee', 'refund_amount', 'discount_amount',
        'created_at', 'signup_date', 'hire_date'
    ], column_name)) AS reason_order
FROM judged
WHERE wording IS NOT NULL
UNION ALL
SELECT source, seq_no, folder,
    list_filter(json_keys(record), lambda name: ends_with(name, '_id'))[1] AS key_column,
    'duplicate:' || key_column, 1, 'duplicate', 100
FROM delivered_rows
QUALIFY seq_no > min(seq_no) OVER (PARTITION BY source, folder, record_key)
