SELECT seq_no, record_key AS event_id, stage, reasons FROM row_verdicts WHERE source = 'ticket_events'
