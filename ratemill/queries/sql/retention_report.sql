SELECT version_id, bucket_name, object_key, is_current,
       CAST(DATE '2025-07-11' - CAST(if(is_current, modified_at, noncurrent_since) AT TIME ZONE 'UTC' AS DATE)
            AS INTEGER) AS age_days,
       CASE WHEN age_days >= 365 THEN 'expire' WHEN age_days >= if(is_current, 30, 90) THEN 'cool'
            ELSE 'keep' END AS action
FROM object_versions WHERE starts_with(object_key, 'raw/')
