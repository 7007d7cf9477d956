WITH lines AS (
    SELECT doc_id, source, digest, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT *, md5(text) AS digest, string_split(text, chr(10)) AS parts FROM documents)
), judged AS (
    SELECT doc_id, line, place, trim(line, ' ' || chr(9) || chr(13)) AS trimmed,
        trimmed <> '' AND count(DISTINCT source) OVER same_line >= 5
            AND count(DISTINCT digest) FILTER (source IS NOT NULL) OVER same_line > 1 AS removed
    FROM lines
    WINDOW same_line AS (PARTITION BY trimmed)
), cleaned AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS rest
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n_removed, 0)::INTEGER AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
