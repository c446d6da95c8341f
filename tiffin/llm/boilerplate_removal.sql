WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text, count(*) OVER (PARTITION BY source) AS all_pages
    FROM documents
), lines AS (
    SELECT row_no, doc_id, source, all_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM docs)
), judged AS (
    SELECT *, count(DISTINCT row_no) OVER (PARTITION BY source, line) AS n_pages,
           regexp_matches(line, '[^\x20\x09-\x0D]') AND n_pages >= 5 AND n_pages / all_pages > 0.02 AS goes
    FROM lines
)
SELECT doc_id, source, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
       count(*) FILTER (goes) AS n_removed_lines
FROM judged GROUP BY row_no, doc_id, source
UNION ALL
SELECT doc_id, source, NULL, 0 FROM docs WHERE text IS NULL
