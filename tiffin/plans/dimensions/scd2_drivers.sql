SELECT driver_id, start_date, driver_sk, shift, vehicle_type, hire_date, rating_avg, on_time_rate, cancel_rate,
    is_active, end_date, end_date IS NULL AS is_current
FROM driver_versions
