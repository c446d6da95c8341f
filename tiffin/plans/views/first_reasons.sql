SELECT * REPLACE (TRY_CAST(typical_refund_pct::VARCHAR AS DECIMAL(5, 2)) AS typical_refund_pct)
FROM raw_reasons
WHERE seq_no NOT IN (SELECT seq_no FROM all_faults WHERE source = 'reasons')
QUALIFY row_number() OVER (PARTITION BY reason_id ORDER BY batch_date) = 1
