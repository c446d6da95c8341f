SELECT seq_no, TRY_CAST(record_key AS BIGINT) AS customer_id, stage, reasons
FROM row_verdicts WHERE source = 'customers'
