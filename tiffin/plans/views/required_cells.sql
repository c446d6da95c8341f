-- Each required value of each row, as text. NaN counts as null.
SELECT source, seq_no, folder, column_name, place,
    CASE WHEN kind <> 'DOUBLE' OR NOT isnan(TRY_CAST(written AS DOUBLE)) THEN written END AS cell
FROM (
    SELECT source, seq_no, folder,
        unnest(json_keys(record)) AS column_name,
        generate_subscripts(json_keys(record), 1) AS place,
        unnest(json_type(record, '$.*')) AS kind,
        unnest(json_extract_string(record, '$.*')) AS written
    FROM delivered_rows
)
WHERE CASE
    WHEN column_name IN ('country', 'timezone') THEN source = 'cities'
    WHEN column_name IN ('discount_pct', 'priority_support') THEN source = 'segments'
    WHEN column_name IN ('priority_code', 'sla_first_response_min', 'sla_resolution_min') THEN source = 'priorities'
    ELSE column_name NOT IN ('seq_no', 'folder_hour', 'batch_date', 'list_name', 'completed_deliveries')
END
