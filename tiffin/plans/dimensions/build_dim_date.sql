WITH RECURSIVE horizons (last_day) AS (
    SELECT min(batch_date) + INTERVAL 5 YEAR FROM raw_customers
    UNION ALL
    SELECT (SELECT min(batch_date) + INTERVAL 5 YEAR FROM raw_customers WHERE batch_date > last_day)
    FROM horizons WHERE last_day IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(batch_date), (SELECT max(last_day) FROM horizons), INTERVAL 1 DAY))::DATE AS d
    FROM raw_customers
)
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS full_date, dayname(d) AS day_of_week, day(d)::INT AS day_of_month,
    week(d)::INT AS week, month(d)::INT AS month, monthname(d) AS month_name, quarter(d)::INT AS quarter,
    year(d)::INT AS year, isodow(d) >= 6 AS is_weekend
FROM days
