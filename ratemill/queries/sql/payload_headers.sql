-- uses: chosen_payloads
WITH stamped AS (
    SELECT *, payload ->> '$.timestamp' AS stamp,
           regexp_extract(stamp, '^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(Z|([+-])(\d\d):?(\d\d)?)?$',
                          ['clock', 'zone', 'sign', 'hours', 'minutes']) AS iso
    FROM chosen_payloads WHERE payload IS NOT NULL
)
SELECT source_file, upper(coalesce(payload ->> '$.source', payload ->> '$.base', 'USD')) AS base_currency,
       CASE WHEN regexp_full_match(stamp, '\d{1,11}') THEN make_timestamp(CAST(stamp AS BIGINT) * 1000000)
            WHEN regexp_full_match(stamp, '\d{12,14}') THEN make_timestamp(CAST(stamp AS BIGINT) * 1000)
            WHEN regexp_full_match(stamp, '\d{15,17}') THEN make_timestamp(CAST(stamp AS BIGINT))
            WHEN regexp_full_match(stamp, '\d{18,19}') THEN make_timestamp(CAST(stamp[:-4] AS BIGINT))
            ELSE TRY_CAST(iso.clock AS TIMESTAMP) - to_minutes(if(iso.sign = '-', -1, 1)
                 * (60 * coalesce(TRY_CAST(iso.hours AS INTEGER), 0) + coalesce(TRY_CAST(iso.minutes AS INTEGER), 0)))
       END AT TIME ZONE 'UTC' AS api_timestamp,
       payload ->> '$.end_date' AS header_end_date, payload ->> '$.privacy' AS privacy,
       CAST(coalesce(len(json_keys(payload, '$.quotes')), 0) AS INTEGER) AS day_count
FROM stamped
