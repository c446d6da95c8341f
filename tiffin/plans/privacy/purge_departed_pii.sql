WITH people AS (
    SELECT source, record_key::BIGINT AS person_id, max(folder)::DATE AS last_seen_date,
        max(max(folder)) OVER (PARTITION BY source)::DATE - max(folder)::DATE >= 3 AS departed,
        bool_or(is_clean) AS in_dimension, count(*) FILTER (NOT is_clean) AS rejected
    FROM row_verdicts WHERE source IN ('customers', 'drivers', 'agents')
    GROUP BY source, record_key
)
SELECT source, person_id, last_seen_date, departed,
    if(departed, in_dimension::BIGINT + rejected, 0) AS rows_erased,
    if(departed, 0, in_dimension::BIGINT) AS vault_rows,
    if(departed, 0, rejected) AS quarantine_rows,
    in_dimension
FROM people WHERE person_id IS NOT NULL
