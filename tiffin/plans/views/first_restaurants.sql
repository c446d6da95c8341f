SELECT * FROM clean_restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY batch_date) = 1
