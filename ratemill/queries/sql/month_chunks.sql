-- uses: normalize_requests
WITH days AS (
    SELECT *, range_start + CAST(unnest(range(range_end - range_start + 1)) AS INTEGER) AS day
    FROM normalize_requests WHERE reject_reason IS NULL
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY min(day)) AS INTEGER) AS chunk_no,
       min(day) AS chunk_start, max(day) AS chunk_end, currencies
FROM days
GROUP BY request_id, currencies, date_trunc('month', day),
         (day - greatest(range_start, CAST(date_trunc('month', day) AS DATE))) // max_days
