WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date,
        list(DISTINCT region_id) AS region_ids
    FROM accepted_orders
),
series AS (
    SELECT region_id, order_date, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM (SELECT order_date, unnest(region_ids) AS region_id FROM days)
    LEFT JOIN accepted_orders USING (region_id, order_date)
    GROUP BY ALL
)
SELECT *,
    (sum(revenue) OVER by_day)::DECIMAL(22, 2) AS running_revenue,
    avg(revenue) OVER (by_day ROWS 6 PRECEDING) AS avg_7d,
    revenue::DOUBLE / nullif(lag(revenue, 7) OVER by_day, 0)::DOUBLE - 1 AS week_change
FROM series
WINDOW by_day AS (PARTITION BY region_id ORDER BY order_date)
