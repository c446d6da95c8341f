WITH days AS (
    SELECT folder::DATE AS batch_date FROM delivered_rows WHERE source NOT IN ('orders', 'tickets', 'ticket_events')
    UNION SELECT batch_date FROM raw_lookups
),
middle AS (
    SELECT batch_date FROM days QUALIFY row_number() OVER (ORDER BY batch_date) = (count(*) OVER () + 1) // 2
),
states AS (
    SELECT 'customers' AS source, seq_no, to_json(tracked) AS state FROM clean_customers
    UNION ALL SELECT 'drivers', seq_no, to_json(tracked) FROM clean_drivers
    UNION ALL SELECT 'agents', seq_no, to_json(tracked) FROM clean_agents
),
came AS (
    SELECT source, folder::DATE AS batch_date, record_key, is_clean, coalesce(state::VARCHAR, '') AS state,
        source IN ('customers', 'restaurants') AND folder::DATE IN (FROM middle) AS is_late
    FROM row_verdicts LEFT JOIN states USING (source, seq_no)
),
judged AS (
    SELECT *,
        is_clean AND NOT is_late AND state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY source, record_key, is_clean, is_late ORDER BY batch_date) AS starts_before,
        is_clean AND state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY source, record_key, is_clean ORDER BY batch_date) AS starts_after
    FROM came
)
SELECT batch_date, source,
    CASE WHEN count(is_late) = 0 THEN 'NOT_FOUND' WHEN bool_or(is_late) THEN 'LATE' ELSE 'ON_TIME' END AS file_state,
    count(*) FILTER (starts_before) AS started_before, count(*) FILTER (starts_after) AS started_after
FROM (
    SELECT batch_date, unnest([
        'customers', 'drivers', 'agents', 'restaurants', 'regions', 'reasons', 'segments', 'categories', 'teams',
        'cities', 'priorities'
    ]) AS source
    FROM days
)
LEFT JOIN judged USING (batch_date, source)
GROUP BY batch_date, source
