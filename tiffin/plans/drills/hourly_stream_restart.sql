SELECT r.folder_hour::DATE AS run_date,
    count(o.ready_at) AS fact_rows,
    count(o.order_id) - count(o.ready_at) AS orphan_rows,
    count(*) - count(o.order_id) AS quarantine_rows,
    coalesce(sum(o.total_amount) FILTER (o.ready_at IS NOT NULL), 0)::DECIMAL(22, 2) AS fact_amount
FROM raw_orders r LEFT JOIN parented_orders o USING (seq_no)
GROUP BY ALL
