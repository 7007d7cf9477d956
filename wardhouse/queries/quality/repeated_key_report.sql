-- uses: all_raw_rows
SELECT feed,
       record_id,
       count(*) AS row_count,
       count(DISTINCT cells) AS variants,
       bool_or(variants_at_once > 1) AS tied_conflict,
       min(load_ts) AS first_load_ts,
       max(load_ts) AS last_load_ts
FROM (
    SELECT *, count(DISTINCT cells) OVER (PARTITION BY feed, record_id, load_ts) AS variants_at_once
    FROM all_raw_rows
    WHERE record_id IS NOT NULL
)
GROUP BY ALL
HAVING row_count > 1
