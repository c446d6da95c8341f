SELECT * REPLACE (TRY_CAST(refund_amount::VARCHAR AS DECIMAL(12, 2)) AS refund_amount)
FROM raw_tickets
WHERE seq_no NOT IN (SELECT seq_no FROM all_faults WHERE source = 'tickets')
