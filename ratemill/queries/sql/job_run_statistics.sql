-- uses: job_notifications, run_spans
SELECT job_name, CAST(date_trunc('month', first_polled_at AT TIME ZONE 'UTC') AS DATE) AS run_month, count(*) AS runs,
       count(*) FILTER (status = 'SUCCEEDED') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'PENDING') AS pending, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (SELECT *, (epoch_us(decided_at) - epoch_us(first_polled_at)) / 1e6 AS seconds
      FROM job_notifications JOIN run_spans USING (run_id))
GROUP BY ALL
