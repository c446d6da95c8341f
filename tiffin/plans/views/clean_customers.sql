SELECT * REPLACE (TRY_CAST(signup_date[:10] AS DATE) AS signup_date), {'segment_id': segment_id} AS tracked
FROM raw_customers
WHERE seq_no NOT IN (SELECT seq_no FROM all_faults WHERE source = 'customers')
