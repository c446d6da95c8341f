-- Every delivered row, with its columns as one JSON object so that all sources fit one view.
SELECT 'orders' AS source, seq_no, folder_hour AS folder, order_id AS record_key, to_json(t) AS record FROM raw_orders t
UNION ALL SELECT 'tickets', seq_no, folder_hour, ticket_id, to_json(t) FROM raw_tickets t
UNION ALL SELECT 'ticket_events', seq_no, folder_hour, event_id, to_json(t) FROM raw_ticket_events t
UNION ALL SELECT 'customers', seq_no, batch_date, customer_id::VARCHAR, to_json(t) FROM raw_customers t
UNION ALL SELECT 'drivers', seq_no, batch_date, driver_id::VARCHAR, to_json(t) FROM raw_drivers t
UNION ALL SELECT 'agents', seq_no, batch_date, agent_id::VARCHAR, to_json(t) FROM raw_agents t
UNION ALL SELECT 'restaurants', seq_no, batch_date, restaurant_id::VARCHAR, to_json(t) FROM raw_restaurants t
UNION ALL SELECT 'regions', seq_no, batch_date, region_id::VARCHAR, to_json(t) FROM raw_regions t
UNION ALL SELECT 'reasons', seq_no, batch_date, reason_id::VARCHAR, to_json(t) FROM raw_reasons t
UNION ALL SELECT list_name, seq_no, batch_date, code_id::VARCHAR, to_json(t) FROM raw_lookups t
WHERE list_name IN ('cities', 'segments', 'categories', 'teams', 'reason_categories', 'priorities', 'channels')
