SELECT r.folder_hour::DATE AS run_date,
    CASE
        WHEN c.order_id IS NULL THEN 'rejected'
        WHEN o.order_id IS NULL THEN 'repeated'
        WHEN o.ready_at IS NULL THEN 'parked'
        ELSE 'loaded'
    END AS disposition,
    count(*) AS row_count,
    coalesce(sum(stored), 0)::DECIMAL(22, 2) AS amount,
    count(*) - count(stored) AS rows_without_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS row_share
FROM (SELECT *, TRY_CAST(total_amount::VARCHAR AS DECIMAL(12, 2)) AS stored FROM raw_orders) r
LEFT JOIN clean_orders c USING (seq_no)
LEFT JOIN parented_orders o USING (seq_no)
GROUP BY 1, 2
