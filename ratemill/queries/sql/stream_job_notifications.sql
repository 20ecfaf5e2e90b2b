-- uses: job_notifications, run_spans
SELECT run_id, job_name, status, decided_at, poll_count, last_polled_at
FROM job_notifications JOIN run_spans USING (run_id)
