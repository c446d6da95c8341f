SELECT order_id, order_date, isodow(order_date) >= 6 AS is_weekend, total_amount AS order_amount,
    c.segment_id, segment.code_name AS segment_name,
    d.tracked.vehicle_type, d.rating_avg AS driver_rating,
    restaurant_name, category.code_name AS category_name,
    region_name, city.code_name AS city_name
FROM accepted_orders o
ASOF LEFT JOIN clean_customers c ON c.customer_id = o.customer_id AND c.batch_date <= o.order_date
ASOF LEFT JOIN clean_drivers d ON d.driver_id = o.driver_id AND d.batch_date <= o.order_date
LEFT JOIN first_restaurants r ON r.restaurant_id = o.restaurant_id
LEFT JOIN first_regions g ON g.region_id = o.region_id
LEFT JOIN first_codes segment ON segment.list_name = 'segments' AND segment.code_id = c.segment_id
LEFT JOIN first_codes category ON category.list_name = 'categories' AND category.code_id = r.category_id
LEFT JOIN first_codes city ON city.list_name = 'cities' AND city.code_id = g.city_id
