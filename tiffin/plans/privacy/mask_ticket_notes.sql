-- Without look-around, phones are found by cutting the text into runs of digits and of other characters.
WITH pieces AS (
    SELECT seq_no, event_id,
        string_split_regex(notes, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+(\.[a-zA-Z0-9-]+)+') AS between_emails,
        regexp_extract_all(array_to_string(between_emails, '[EMAIL]'), '[0-9]+|[^0-9]+') AS runs
    FROM raw_ticket_events
)
SELECT seq_no, event_id,
    array_to_string([if(regexp_full_match(run, '01[0125]\d{8}'), '[PHONE]', run) FOR run IN runs], '') AS masked_notes,
    coalesce(len(between_emails) - 1, 0)::INT AS emails_masked,
    coalesce(len([run FOR run IN runs IF regexp_full_match(run, '01[0125]\d{8}')]), 0)::INT AS phones_masked
FROM pieces
