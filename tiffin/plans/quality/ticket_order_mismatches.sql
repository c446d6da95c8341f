SELECT * FROM (
    SELECT ticket_id, order_id,
        t.customer_id <> o.customer_id AS customer_differs,
        t.driver_id <> o.driver_id AS driver_differs,
        t.restaurant_id <> o.restaurant_id AS restaurant_differs,
        created_at < order_created_at AS before_order,
        coalesce(sum(refund_amount) OVER (PARTITION BY order_id), 0)::DECIMAL(22, 2) AS order_refunds,
        coalesce(order_refunds > total_amount, false) AS over_refunded
    FROM accepted_tickets t JOIN accepted_orders o USING (order_id)
)
WHERE customer_differs OR driver_differs OR restaurant_differs OR before_order OR over_refunded
