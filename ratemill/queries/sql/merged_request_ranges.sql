-- uses: normalize_requests
WITH days AS (
    SELECT request_id, root, range_start + CAST(unnest(range(range_end - range_start + 1)) AS INTEGER) AS day
    FROM normalize_requests WHERE reject_reason IS NULL
), stretches AS (
    SELECT *, day - CAST(dense_rank() OVER (PARTITION BY root ORDER BY day) AS INTEGER) AS stretch FROM days
)
SELECT root, min(day) AS range_start, max(day) AS range_end, count(DISTINCT request_id) AS request_count,
       count(*) AS requested_days, count(*) - count(DISTINCT day) AS redundant_days
FROM stretches GROUP BY root, stretch
