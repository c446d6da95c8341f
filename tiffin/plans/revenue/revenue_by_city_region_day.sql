SELECT CASE grouping(city_id, region_id, order_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'region' WHEN 3 THEN 'city' ELSE 'total'
    END AS grain,
    city_id, region_id, order_date,
    count(*) AS orders,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT customer_id) AS customers,
    revenue::DOUBLE / count(*) AS avg_order_value
FROM accepted_orders LEFT JOIN first_regions USING (region_id)
GROUP BY ROLLUP (city_id, region_id, order_date)
HAVING count(*) > 0
