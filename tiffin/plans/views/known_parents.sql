-- The keys of the four entities that have a clean row, and the batch that brought the first.
SELECT source, TRY_CAST(record_key AS BIGINT) AS parent_id, min(folder) + INTERVAL 6 HOUR AS known_at
FROM row_verdicts
WHERE is_clean AND source IN ('customers', 'restaurants', 'drivers', 'agents')
GROUP BY ALL
