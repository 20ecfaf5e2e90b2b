-- uses: job_notifications
SELECT run_id, if(decided_at < TIMESTAMPTZ '2025-07-01 00:00:00+00', 1, 2) AS round_no, job_name, status, start_time,
       end_time, if(status = 'SUCCEEDED', 'downstream', 'alert') AS route
FROM job_notifications WHERE status <> 'PENDING'
