-- uses: staged_file_listing
-- Every line after a file's first, with its values and the number of them that its feed expects.
WITH numbered AS (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT path, regexp_split_to_array(content, '\r?\n') AS lines FROM staged_files)
),
split AS (
    SELECT *,
           regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|))+') AS well_quoted,
           list_transform(
               regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",][^,]*|)', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS texts
    FROM numbered
    WHERE line_no > 1
)
SELECT path, feed, modified_at, line_no, line, well_quoted,
       list_transform(texts, lambda t: CASE WHEN t NOT IN ('NULL', 'null', '') THEN t END) AS fields,
       CASE feed WHEN 'doctors' THEN 3 WHEN 'appointments' THEN 6 ELSE 5 END AS width
FROM split
JOIN staged_file_listing USING (path)
WHERE feed IS NOT NULL
