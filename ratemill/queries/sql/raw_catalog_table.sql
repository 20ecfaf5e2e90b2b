-- uses: payloads_of_two_runs as chosen_payloads, payload_headers
SELECT present.source_file[2:] AS file_path, CAST(year(chunk_start) AS INTEGER) AS folder_year,
       CAST(month(chunk_start) AS INTEGER) AS folder_month, present.base_currency, present.api_timestamp,
       present.day_count, earlier.source_file IS NOT NULL AS seen_before, earlier.api_timestamp AS earlier_api_timestamp
FROM payload_headers AS present JOIN chosen_payloads USING (source_file)
LEFT JOIN payload_headers AS earlier ON earlier.source_file = '1' || present.source_file[2:]
WHERE present.source_file[1] = '2'
