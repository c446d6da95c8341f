SELECT seq_no, record_key AS order_id, stage, reasons FROM row_verdicts WHERE source = 'orders'
