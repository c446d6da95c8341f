SELECT source, seq_no, r.record_key, folder_hour, status,
    NOT bool_or(is_clean) OVER same_key AND folder_hour = min(folder_hour) OVER same_key AS is_new
FROM relaxed_rows r JOIN row_verdicts USING (source, seq_no)
WINDOW same_key AS (PARTITION BY source, r.record_key)
QUALIFY NOT is_clean
