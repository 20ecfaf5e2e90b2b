-- uses: judged_polls
SELECT run_id, job_name, status, decided_at, if(status = 'PENDING', NULL, started_on) AS start_time,
       if(status = 'PENDING', NULL, completed_on) AS end_time,
       if(status = 'FAILED', error_message, NULL) AS error_message
FROM judged_polls QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY decided_at NULLS LAST, polled_at DESC) = 1
