-- uses: retention_report
WITH compared AS (
    SELECT version_id, size_bytes,
           etag = lag(etag) OVER (PARTITION BY bucket_name, object_key ORDER BY modified_at, version_id) AS is_rewrite
    FROM object_versions
)
SELECT bucket_name, action, count(*) AS versions, count(DISTINCT object_key) AS objects,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       CAST(sum(if(is_rewrite, size_bytes, 0)) AS BIGINT) AS rewrite_bytes
FROM retention_report JOIN compared USING (version_id) GROUP BY ALL
