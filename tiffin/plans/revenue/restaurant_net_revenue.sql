SELECT restaurant_id, order_date,
    count(*) AS orders,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS gross_revenue,
    sum(o.tickets)::BIGINT AS tickets,
    count(*) FILTER (o.tickets > 0) AS orders_with_ticket,
    sum(o.refunds)::DECIMAL(22, 2) AS refunds,
    (gross_revenue - sum(o.refunds))::DECIMAL(22, 2) AS net_revenue
FROM complained_orders o
GROUP BY 1, 2
