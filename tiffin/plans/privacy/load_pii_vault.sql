SELECT source, person_id, row_number() OVER (PARTITION BY source ORDER BY batch_date, seq_no) AS pii_sk,
    person_name, email, phone, national_id, batch_date AS stored_on
FROM (
    SELECT * FROM (
        SELECT 'customers' AS source, customer_id AS person_id, full_name AS person_name, email, phone,
            NULL AS national_id, batch_date, seq_no
        FROM clean_customers
        UNION ALL
        SELECT 'drivers', driver_id, driver_name, NULL, driver_phone, national_id, batch_date, seq_no FROM clean_drivers
        UNION ALL
        SELECT 'agents', agent_id, agent_name, agent_email, agent_phone, NULL, batch_date, seq_no FROM clean_agents
    )
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY source, person_id)
)
