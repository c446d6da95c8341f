-- Accepted orders with the number and refunds of their accepted tickets.
SELECT o.*, coalesce(t.tickets, 0) AS tickets, coalesce(t.refunds, 0) AS refunds
FROM accepted_orders o
LEFT JOIN (
    SELECT order_id, count(*) AS tickets, sum(refund_amount) AS refunds FROM accepted_tickets GROUP BY ALL
) t USING (order_id)
