SELECT city_id, week_start,
    (row_number() OVER (PARTITION BY city_id, week_start ORDER BY revenue DESC, restaurant_id))::INT AS revenue_rank,
    restaurant_id, restaurant_name, orders, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY city_id, week_start), 0)::DOUBLE AS revenue_share
FROM (
    SELECT city_id, date_trunc('week', order_date)::DATE AS week_start, restaurant_id, restaurant_name,
        count(*) AS orders,
        coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM accepted_orders
    JOIN first_regions USING (region_id)
    JOIN first_restaurants USING (restaurant_id)
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
