SELECT customer_id, start_date, customer_sk, segment_id, gender, signup_date, end_date, end_date IS NULL AS is_current
FROM customer_versions
