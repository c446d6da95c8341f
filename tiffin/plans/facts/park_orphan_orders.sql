SELECT order_id, folder_hour, customer_id, restaurant_id, driver_id, total_amount AS order_amount,
    coalesce(customer_at > folder_hour, true) AS is_customer_sk_orphan,
    coalesce(restaurant_at > folder_hour, true) AS is_restaurant_sk_orphan,
    coalesce(driver_at > folder_hour, true) AS is_driver_sk_orphan,
    is_customer_sk_orphan::INT + is_restaurant_sk_orphan::INT + is_driver_sk_orphan::INT AS unmatched_fk_count,
    concat_ws(
        ', ',
        if(is_customer_sk_orphan, 'Cust', NULL),
        if(is_restaurant_sk_orphan, 'Rest', NULL),
        if(is_driver_sk_orphan, 'Driv', NULL)
    ) AS rejection_reason
FROM parented_orders
WHERE coalesce(ready_at > folder_hour, true)
