WITH hourly AS (
    SELECT source, date_trunc('hour', folder) AS hour_start, is_clean
    FROM row_verdicts WHERE source IN ('orders', 'tickets')
),
counted AS (
    SELECT source, hour_start, count(is_clean) AS rows_in, count(*) FILTER (NOT is_clean) AS rows_rejected
    FROM (
        SELECT source, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM hourly GROUP BY source
    )
    LEFT JOIN hourly USING (source, hour_start)
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(rows_in) OVER day_before AS usual_in, sum(rows_rejected) OVER day_before AS usual_rejected
    FROM counted
    WINDOW day_before AS (PARTITION BY source ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT source, hour_start, if(rows_in = 0, 'no_data', 'reject_spike') AS alert, rows_in, rows_rejected,
    usual_rejected / nullif(usual_in, 0) AS baseline_rate
FROM compared
WHERE rows_in = 0 OR (
    rows_in >= 10 AND rows_rejected * 4 >= rows_in
    AND coalesce(rows_rejected * usual_in >= 2 * usual_rejected * rows_in, true)
)
