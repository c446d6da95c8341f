SELECT * REPLACE (
    TRY_CAST(order_amount::VARCHAR AS DECIMAL(12, 2)) AS order_amount,
    TRY_CAST(delivery_fee::VARCHAR AS DECIMAL(12, 2)) AS delivery_fee,
    TRY_CAST(discount_amount::VARCHAR AS DECIMAL(12, 2)) AS discount_amount,
    TRY_CAST(total_amount::VARCHAR AS DECIMAL(12, 2)) AS total_amount
)
FROM raw_orders
WHERE seq_no NOT IN (SELECT seq_no FROM all_faults WHERE source = 'orders')
