SELECT l.* REPLACE (TRY_CAST(discount_pct::VARCHAR AS DECIMAL(5, 2)) AS discount_pct)
FROM raw_lookups l
JOIN row_verdicts v ON v.source = l.list_name AND v.seq_no = l.seq_no AND v.is_clean
WHERE list_name IN ('cities', 'segments', 'categories', 'teams', 'reason_categories', 'priorities', 'channels')
QUALIFY row_number() OVER (PARTITION BY list_name, code_id ORDER BY batch_date) = 1
