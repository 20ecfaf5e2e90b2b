SELECT run_id, first(job_name ORDER BY polled_at) AS first_job_name, min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at, count(DISTINCT polled_at) AS poll_count
FROM job_polls GROUP BY run_id
