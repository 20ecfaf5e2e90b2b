-- uses: chosen_payloads
WITH located AS (
    SELECT source_file, len(json_keys(payload, '$.quotes')) > 0 AS has_pairs,
           payload -> if(has_pairs, '$.quotes', '$.rates') AS days
    FROM chosen_payloads
)
SELECT source_file, has_pairs, day.key AS day_key, day.value AS entries, day.type = 'OBJECT' AS has_entries,
       CASE WHEN regexp_full_match(day.key, '\d{4}-\d\d-\d\d') THEN TRY_CAST(day.key AS DATE) END AS end_date
FROM located, json_each(days) AS day WHERE json_type(days) = 'OBJECT'
