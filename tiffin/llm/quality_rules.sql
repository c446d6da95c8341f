-- The counts by brute force, and the bounds from the exact quartiles of the values rounded to their sketch bins.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, lang, source, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM words WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
), covered AS (
    SELECT row_no, count(DISTINCT spot) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS spot FROM repeated) GROUP BY row_no
), lines AS (
    SELECT row_no, count(*) AS n, count(*) - count(DISTINCT line) AS again
    FROM (SELECT row_no, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row_no
), counts AS (
    SELECT row_no, doc_id, lang, source, len(words) AS n_words,
           row_number() OVER (PARTITION BY lang, source, body ORDER BY row_no) > 1 AS is_copy,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           length(regexp_replace(body, '[^A-Z]+', '', 'g')) AS n_capitals,
           coalesce(lines.n, 0) AS n_lines, coalesce(again, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words
    FROM docs LEFT JOIN lines USING (row_no) LEFT JOIN covered USING (row_no)
), signals AS (
    SELECT row_no, lang, source, is_copy, unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['word_length', 'symbols', 'capitals', 'repeated_lines', 'repeated_words']) AS signal,
           unnest([0.5, 0.04, 0.1, 0.15, 0.15]) AS slack,
           unnest([word_chars / n_words, n_symbols / n_words, n_capitals / word_chars, n_dup_lines / n_lines,
                   n_repeat_words / n_words]) AS ratio
    FROM counts WHERE n_words > 0
), binned AS (
    SELECT *, CASE WHEN is_copy THEN NULL WHEN ratio < 1e-6 THEN 0
                   ELSE 0.995 * pow(1.005 / 0.995, ceil(ln(ratio) / ln(1.005 / 0.995))) END AS bin
    FROM signals
), placed AS (
    SELECT *, CASE WHEN count(bin) OVER own >= 30 THEN quantile_cont(bin, [0.25, 0.75]) OVER own
                   ELSE quantile_cont(bin, [0.25, 0.75]) OVER (PARTITION BY lang, signal) END AS q
    FROM binned WINDOW own AS (PARTITION BY lang, source, signal)
), breaches AS (
    SELECT row_no, string_agg(signal, ',' ORDER BY place) AS signals FROM placed
    WHERE ratio > q[2] + 3 * (q[2] - q[1] + slack) OR (place = 1 AND ratio < q[1] - 3 * (q[2] - q[1] + slack))
    GROUP BY row_no
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND signals IS NULL AS kept, coalesce(signals, '') AS out_of_bounds
FROM counts LEFT JOIN breaches USING (row_no)
