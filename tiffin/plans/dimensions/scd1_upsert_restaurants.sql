WITH compared AS (
    SELECT *,
        attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY restaurant_id ORDER BY batch_date) AS differs
    FROM (
        SELECT *, (restaurant_name, category_id, price_tier, rating_avg, prep_time_avg_min, is_active) AS attributes
        FROM clean_restaurants
    )
)
SELECT restaurant_id, restaurant_name, category_id, price_tier, rating_avg, prep_time_avg_min, is_active,
    min(batch_date) OVER same_key AS inserted_on,
    max(batch_date) FILTER (differs) OVER same_key AS changed_on
FROM compared
WINDOW same_key AS (PARTITION BY restaurant_id)
QUALIFY batch_date = max(batch_date) OVER same_key
