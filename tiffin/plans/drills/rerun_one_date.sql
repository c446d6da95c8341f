WITH busiest AS (
    SELECT folder_hour::DATE AS run_date FROM raw_orders GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
known AS (
    SELECT * FROM known_parents WHERE known_at::DATE <= (FROM busiest)
),
of_that_date AS (
    SELECT * FROM clean_orders
    WHERE folder_hour::DATE = (FROM busiest)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY folder_hour) = 1
)
SELECT folder_hour, replace(order_created_at[:10], '-', '')::INT AS order_date_id,
    count(*) AS orders,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
FROM of_that_date
WHERE customer_id IN (SELECT parent_id FROM known WHERE source = 'customers')
    AND restaurant_id IN (SELECT parent_id FROM known WHERE source = 'restaurants')
    AND driver_id IN (SELECT parent_id FROM known WHERE source = 'drivers')
GROUP BY ALL
