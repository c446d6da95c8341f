WITH RECURSIVE uses AS (
    SELECT * FROM (SELECT DISTINCT customer_id, unnest([lower(email), phone]) AS contact FROM clean_customers)
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
),
reach (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM clean_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN uses a ON a.customer_id = r.other_id JOIN uses b USING (contact)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
