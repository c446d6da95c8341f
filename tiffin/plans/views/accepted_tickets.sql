SELECT * REPLACE (
    TRY_CAST(created_at AS TIMESTAMP) AS created_at,
    TRY_CAST(first_response_at AS TIMESTAMP) AS first_response_at,
    TRY_CAST(resolved_at AS TIMESTAMP) AS resolved_at,
    TRY_CAST(sla_first_due_at AS TIMESTAMP) AS sla_first_due_at,
    TRY_CAST(sla_resolve_due_at AS TIMESTAMP) AS sla_resolve_due_at
)
FROM clean_tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY folder_hour, seq_no) = 1
