WITH links (child_source, child_column, parent_source) AS (
    VALUES ('orders', 'customer_id', 'customers'), ('orders', 'restaurant_id', 'restaurants'),
        ('orders', 'driver_id', 'drivers'), ('orders', 'region_id', 'regions'),
        ('tickets', 'order_id', 'orders'), ('tickets', 'customer_id', 'customers'),
        ('tickets', 'driver_id', 'drivers'), ('tickets', 'restaurant_id', 'restaurants'),
        ('tickets', 'agent_id', 'agents'), ('tickets', 'reason_id', 'reasons'),
        ('tickets', 'priority_id', 'priorities'), ('tickets', 'channel_id', 'channels'),
        ('ticket_events', 'ticket_id', 'tickets'), ('ticket_events', 'agent_id', 'agents'),
        ('customers', 'region_id', 'regions'), ('customers', 'segment_id', 'segments'),
        ('drivers', 'region_id', 'regions'), ('agents', 'team_id', 'teams'),
        ('restaurants', 'region_id', 'regions'), ('restaurants', 'category_id', 'categories'),
        ('regions', 'city_id', 'cities'), ('reasons', 'reason_category_id', 'reason_categories')
),
mentions AS (
    SELECT source AS child_source, column_name AS child_column, cell
    FROM required_cells ANTI JOIN all_faults USING (source, seq_no)
),
parents AS (
    SELECT DISTINCT source AS parent_source, record_key AS cell, true AS is_known FROM row_verdicts WHERE is_clean
)
SELECT child_source, child_column, parent_source,
    count(cell) AS rows_checked,
    count(cell) FILTER (is_known IS NULL) AS dangling_rows,
    count(DISTINCT cell) FILTER (is_known IS NULL) AS dangling_keys
FROM links
LEFT JOIN mentions USING (child_source, child_column)
LEFT JOIN parents USING (parent_source, cell)
GROUP BY ALL
