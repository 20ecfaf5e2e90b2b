-- uses: job_notifications
SELECT run_id, job_name, status, start_time, end_time, if(status = 'SUCCEEDED', 'downstream', 'alert') AS route
FROM job_notifications WHERE status <> 'PENDING'
