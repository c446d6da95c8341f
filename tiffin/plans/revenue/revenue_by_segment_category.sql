SELECT ['both', 'segment', 'category', 'total'][grouping(segment_id, category_id) + 1] AS grain,
    segment_id, category_id,
    count(*) AS orders,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(discount_amount), 0)::DECIMAL(22, 2) AS discounts,
    revenue::DOUBLE / (SELECT nullif(sum(total_amount), 0)::DOUBLE FROM accepted_orders) AS revenue_share
FROM accepted_orders o
ASOF LEFT JOIN clean_customers c ON c.customer_id = o.customer_id AND c.batch_date <= o.order_date
LEFT JOIN first_restaurants USING (restaurant_id)
GROUP BY CUBE (segment_id, category_id)
HAVING count(*) > 0
