SELECT ticket_id, t.order_id, o.order_id IS NOT NULL AS matched, region_id, total_amount AS order_amount,
    if(o.folder_hour <= t.folder_hour, 0, date_sub('hour', t.folder_hour, o.folder_hour))::INT AS wait_hours,
    date_sub('minute', order_created_at, created_at) AS minutes_to_complaint
FROM accepted_tickets t
LEFT JOIN accepted_orders o ON o.order_id = t.order_id
    AND o.folder_hour BETWEEN t.folder_hour - INTERVAL 24 HOUR AND t.folder_hour + INTERVAL 24 HOUR
