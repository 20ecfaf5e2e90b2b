-- uses: chosen_payloads
SELECT source_file, true AS has_pairs, day.key AS day_key, day.value AS entries,
       day.type = 'OBJECT' AND len(json_keys(day.value)) > 0 AS has_entries,
       CASE WHEN regexp_full_match(day.key, '\d{4}-\d\d-\d\d') THEN TRY_CAST(day.key AS DATE) END AS end_date
FROM chosen_payloads, json_each(json_extract(payload, '$.quotes')) AS day
WHERE json_type(payload, '$.quotes') = 'OBJECT'
