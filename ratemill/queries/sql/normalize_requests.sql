WITH typed AS (
    SELECT *, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks FROM ingest_requests
), parsed AS (
    SELECT request_id, output_root, rtrim(output_root, '/') AS root,
           [CASE WHEN upper(coalesce(d, '')) IN ('', 'TODAY') THEN CAST(submitted_at AT TIME ZONE 'UTC' AS DATE)
                 WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}([T ]|$)') THEN TRY_CAST(d[1:10] AS DATE) END
            FOR d IN [trim(start_date, blanks), trim(end_date, blanks)]] AS days,
           CASE WHEN coalesce(currencies, '') = '' THEN 'USD,EUR,INR'
                ELSE coalesce(array_to_string(
                    [upper(trim(c, blanks)) FOR c IN split(currencies, ',') IF trim(c, blanks) <> ''], ','), '')
           END AS currency_list,
           CASE WHEN coalesce(max_days_per_call, '') = '' THEN 365
                WHEN regexp_full_match(trim(max_days_per_call, blanks), '\+?\d+')
                THEN TRY_CAST(trim(max_days_per_call, blanks) AS INTEGER) END AS max_days
    FROM typed
), judged AS (
    SELECT *, CASE WHEN coalesce(output_root, '') = '' THEN 'missing_root'
                   WHEN NOT starts_with(root, 's3://') OR contains(root || '/', '/currency-script/') THEN 'bad_root'
                   WHEN days[1] IS NULL OR days[2] IS NULL THEN 'bad_date'
                   WHEN coalesce(max_days, 0) < 1 THEN 'bad_cap' END AS reject_reason
    FROM parsed
)
SELECT request_id, list_min(days) AS range_start, list_max(days) AS range_end, currency_list AS currencies,
       max_days, root, reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT request_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
