SELECT source, c.seq_no, c.batch_date, record_key, parent_id, p.batch_date AS parent_known_from
FROM (
    SELECT 'customers' AS source, seq_no, batch_date, customer_id AS record_key, segment_id AS parent_id,
        'segments' AS list_name
    FROM clean_customers
    UNION ALL SELECT 'restaurants', seq_no, batch_date, restaurant_id, category_id, 'categories' FROM clean_restaurants
    UNION ALL SELECT 'agents', seq_no, batch_date, agent_id, team_id, 'teams' FROM clean_agents
) c
LEFT JOIN first_codes p ON p.list_name = c.list_name AND p.code_id = c.parent_id
WHERE p.batch_date IS NULL OR p.batch_date > c.batch_date
