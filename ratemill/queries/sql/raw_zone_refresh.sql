-- uses: valid_texts
WITH files AS (
    SELECT *, regexp_extract(source_file, '/year=(\d{4})/month=(\d{2})/', ['year', 'month']) AS folder,
           raw_data IN (FROM valid_texts) AS is_valid
    FROM raw_payloads WHERE raw_data <> ''
)
SELECT if(folder.year = '', 'other', folder.year || '-' || folder.month) AS folder_month,
       count(*) FILTER (landed_at < TIMESTAMPTZ '2025-06-15 00:00:00+00') AS files_before, count(*) AS files_after,
       count(*) FILTER (NOT is_valid) AS unparsed_files, CAST(sum(strlen(raw_data)) AS BIGINT) AS text_bytes
FROM files GROUP BY ALL
