SELECT order_id, folder_hour, order_status AS status, TRY_CAST(total_amount::VARCHAR AS DECIMAL(12, 2)) AS order_amount,
    NOT (
        customer_id IN (SELECT parent_id FROM known_parents WHERE source = 'customers')
        AND restaurant_id IN (SELECT parent_id FROM known_parents WHERE source = 'restaurants')
        AND driver_id IN (SELECT parent_id FROM known_parents WHERE source = 'drivers')
    ) AS is_parked
FROM raw_orders
WHERE seq_no IN (SELECT seq_no FROM relaxed_rows WHERE source = 'orders')
    AND order_id NOT IN (SELECT order_id FROM clean_orders)
QUALIFY folder_hour = min(folder_hour) OVER (PARTITION BY order_id)
