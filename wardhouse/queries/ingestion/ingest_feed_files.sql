-- uses: landed_lines
SELECT feed,
       path AS source_file,
       modified_at AS load_ts,
       fields[1] AS field_1,
       fields[2] AS field_2,
       fields[3] AS field_3,
       fields[4] AS field_4,
       CASE WHEN feed <> 'billing' THEN fields[5] END AS field_5,
       fields[6] AS field_6
FROM landed_lines
WHERE well_quoted AND len(fields) = width
