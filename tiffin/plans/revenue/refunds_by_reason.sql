SELECT reason_id, reason_name, reason_category_id, typical_refund_pct,
    count(*) AS tickets,
    count(*) FILTER (refund_amount > 0) AS refunded_tickets,
    coalesce(sum(refund_amount), 0)::DECIMAL(22, 2) AS refunds,
    refunds::DOUBLE / nullif(sum(total_amount) FILTER (refund_amount > 0), 0)::DOUBLE AS actual_refund_pct,
    count(*) FILTER (refund_amount > 0 AND refund_amount > typical_refund_pct * total_amount) AS above_typical
FROM accepted_tickets
JOIN accepted_orders USING (order_id)
LEFT JOIN first_reasons USING (reason_id)
GROUP BY 1, 2, 3, 4
