SELECT CASE
        WHEN duration < 0 THEN 'negative'
        WHEN duration <= 30 THEN '0-30'
        WHEN duration <= 45 THEN '31-45'
        WHEN duration <= 60 THEN '46-60'
        WHEN duration <= 90 THEN '61-90'
        ELSE 'over 90'
    END AS duration_band,
    count(*) AS orders,
    count(*) FILTER (o.tickets > 0) AS orders_with_ticket,
    sum(o.tickets)::BIGINT AS tickets,
    orders_with_ticket / count(*) AS complaint_rate,
    sum(o.refunds)::DECIMAL(22, 2) AS refunds,
    sum(o.refunds)::DOUBLE / count(*) AS refund_per_order
FROM complained_orders o
GROUP BY 1
