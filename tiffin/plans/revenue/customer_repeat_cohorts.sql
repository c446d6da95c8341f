WITH members AS (
    SELECT customer_id, min(order_date) AS cohort_date, count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM accepted_orders
    GROUP BY customer_id
)
SELECT cohort_date, (order_date - cohort_date)::INT AS day_offset, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(*) AS orders,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
    active_customers / cohort_size AS retention
FROM accepted_orders JOIN members USING (customer_id)
GROUP BY 1, 2, 3
