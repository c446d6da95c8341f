WITH submitted AS (
    SELECT *, (
        SELECT min(folder) + INTERVAL 6 HOUR FROM delivered_rows WHERE source IN ('customers', 'restaurants', 'drivers')
    ) AS first_batch
    FROM parented_orders
)
SELECT order_id, ready_at IS NOT NULL AS promoted,
    concat_ws(
        ', ',
        if(customer_at = first_batch, NULL, 'Cust'),
        if(restaurant_at = first_batch, NULL, 'Rest'),
        if(driver_at = first_batch, NULL, 'Driv')
    ) AS reason_before,
    nullif(concat_ws(
        ', ',
        if(customer_at IS NULL, 'Cust', NULL),
        if(restaurant_at IS NULL, 'Rest', NULL),
        if(driver_at IS NULL, 'Driv', NULL)
    ), '') AS reason_after,
    (3 - list_count([customer_at, restaurant_at, driver_at]))::INT AS unmatched_fk_count,
    total_amount AS order_amount,
    if(promoted, segment_id, NULL) AS segment_id
FROM submitted o
LEFT JOIN customer_versions c ON c.customer_id = o.customer_id AND c.end_date IS NULL
WHERE ready_at IS NULL OR ready_at > first_batch
