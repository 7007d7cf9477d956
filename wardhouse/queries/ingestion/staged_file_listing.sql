SELECT path,
       nullif(regexp_extract(path, '^(patients|doctors|appointments|billing|medical)/', 1), '') AS feed,
       strlen(content) AS size_bytes,
       modified_at
FROM staged_files
