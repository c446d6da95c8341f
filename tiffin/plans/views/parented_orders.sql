-- Accepted orders with the batch from which each parent, and all three, are known; null if never.
SELECT o.*, c.known_at AS customer_at, r.known_at AS restaurant_at, d.known_at AS driver_at,
    CASE WHEN c.known_at IS NOT NULL AND r.known_at IS NOT NULL AND d.known_at IS NOT NULL
        THEN greatest(c.known_at, r.known_at, d.known_at) END AS ready_at
FROM accepted_orders o
LEFT JOIN known_parents c ON c.source = 'customers' AND c.parent_id = o.customer_id
LEFT JOIN known_parents r ON r.source = 'restaurants' AND r.parent_id = o.restaurant_id
LEFT JOIN known_parents d ON d.source = 'drivers' AND d.parent_id = o.driver_id
