SELECT customer_sk, customer_id, start_date,
    lag(customer_sk) OVER (PARTITION BY customer_id ORDER BY start_date) AS previous_sk
FROM customer_versions
