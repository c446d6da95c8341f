SELECT source, seq_no, folder, record_key, first_rule, reasons, first_rule IS NULL AS is_clean,
    CASE WHEN first_rule IS NULL THEN 'clean' WHEN first_rule = 'business' THEN 'business' ELSE 'schema' END AS stage
FROM delivered_rows
LEFT JOIN (
    SELECT source, seq_no,
        arg_min(rule_name, reason_order) AS first_rule,
        string_agg(reason, '; ' ORDER BY reason_order) AS reasons
    FROM reported_faults
    GROUP BY ALL
) USING (source, seq_no)
