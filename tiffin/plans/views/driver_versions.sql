SELECT *,
    batch_date AS start_date,
    lead(batch_date) OVER (PARTITION BY driver_id ORDER BY batch_date) - 1 AS end_date,
    row_number() OVER (ORDER BY batch_date, seq_no) AS driver_sk
FROM (
    SELECT * FROM clean_drivers
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY driver_id ORDER BY batch_date)
)
