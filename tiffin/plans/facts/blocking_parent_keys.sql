WITH needs AS (
    SELECT folder_hour, total_amount, list_count([customer_at, restaurant_at, driver_at]) AS parents_known,
        unnest(['customers', 'restaurants', 'drivers']) AS parent_source,
        unnest([customer_id, restaurant_id, driver_id]) AS parent_id,
        unnest([customer_at, restaurant_at, driver_at]) AS known_at
    FROM parented_orders
),
sent AS (
    SELECT DISTINCT source AS parent_source, TRY_CAST(record_key AS BIGINT) AS parent_id, 'always_rejected' AS cause
    FROM delivered_rows
)
SELECT parent_source, parent_id, coalesce(cause, 'never_sent') AS cause,
    count(*) AS blocked_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS blocked_amount,
    count(*) FILTER (parents_known = 2) AS sole_blocker_orders,
    min(folder_hour) AS first_folder
FROM needs LEFT JOIN sent USING (parent_source, parent_id)
WHERE known_at IS NULL
GROUP BY ALL
