-- uses: landed_lines
SELECT path,
       line_no,
       feed,
       CASE WHEN NOT well_quoted THEN 'BROKEN_QUOTE'
            WHEN len(fields) < width THEN 'TOO_FEW_FIELDS'
            ELSE 'TOO_MANY_FIELDS' END AS reason,
       line
FROM landed_lines
WHERE line <> '' AND NOT (well_quoted AND len(fields) = width)
