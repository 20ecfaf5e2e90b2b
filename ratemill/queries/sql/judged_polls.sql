SELECT *, CASE WHEN run_state = 'SUCCEEDED' THEN 'SUCCEEDED'
               WHEN run_state IN ('FAILED', 'STOPPED', 'TIMEOUT') THEN 'FAILED'
               WHEN run_state IS DISTINCT FROM 'RUNNING' AND attempts >= 150 THEN 'FAILED'
               ELSE 'PENDING' END AS status,
       if(status = 'PENDING', NULL, polled_at) AS decided_at
FROM job_polls
