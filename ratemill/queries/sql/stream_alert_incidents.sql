-- uses: stream_route_events
WITH alerts AS (
    SELECT coalesce(job_name, 'N/A') AS job, published_at,
           published_at > lag(published_at) OVER (PARTITION BY job ORDER BY published_at) + INTERVAL 30 MINUTES
               AS is_new
    FROM stream_route_events WHERE route = 'alert'
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY job ORDER BY published_at) AS incident FROM alerts
)
SELECT job AS job_name, min(published_at) AS first_alert_at, max(published_at) AS last_alert_at, count(*) AS alert_count
FROM numbered GROUP BY job, incident
