SELECT *, order_created_at::DATE AS order_date, date_sub('minute', order_created_at, delivered_at) AS duration
FROM (
    SELECT * REPLACE (
        TRY_CAST(order_created_at AS TIMESTAMP) AS order_created_at, TRY_CAST(delivered_at AS TIMESTAMP) AS delivered_at
    )
    FROM clean_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY folder_hour, seq_no) = 1
)
