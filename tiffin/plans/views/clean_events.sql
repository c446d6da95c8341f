SELECT * FROM raw_ticket_events WHERE seq_no NOT IN (SELECT seq_no FROM all_faults WHERE source = 'ticket_events')
