SELECT seq_no, record_key AS ticket_id, stage, reasons FROM row_verdicts WHERE source = 'tickets'
