SELECT restaurant_id, restaurant_name, category_id, price_tier, rating_avg, prep_time_avg_min, is_active,
    batch_date AS inserted_on
FROM first_restaurants
