-- uses: judged_calls
WITH calls AS (
    SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS call_date,
           count(*) OVER (PARTITION BY call_date, verdict) AS alike
    FROM judged_calls
)
SELECT call_date, count(*) AS calls, count(*) FILTER (action = 'fail') AS failed,
       count(*) FILTER (action = 'skip') AS skipped, count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (attempt > 1 AND action = 'land') AS recovered,
       first(verdict ORDER BY alike DESC, verdict) FILTER (action = 'fail') AS top_failure,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM calls GROUP BY call_date
