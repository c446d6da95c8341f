SELECT * REPLACE (TRY_CAST(delivery_base_fee::VARCHAR AS DECIMAL(8, 2)) AS delivery_base_fee)
FROM raw_regions
WHERE seq_no NOT IN (SELECT seq_no FROM all_faults WHERE source = 'regions')
QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY batch_date) = 1
