-- uses: quoted_entries
SELECT source_file, NULL AS day_key, NULL AS quote_key, if(payload IS NULL, 'no_payload', 'no_quotes') AS reason
FROM chosen_payloads WHERE coalesce(len(json_keys(payload, '$.quotes')), 0) = 0
UNION ALL
SELECT source_file, day_key, NULL, if(end_date IS NULL, 'bad_date', 'bad_day')
FROM quoted_days WHERE end_date IS NULL OR NOT has_entries
UNION ALL
SELECT source_file, day_key, quote_key, 'bad_rate' FROM quoted_entries WHERE rate IS NULL
