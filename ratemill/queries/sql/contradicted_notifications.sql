-- uses: job_notifications
SELECT run.run_id, run.job_name, run.status, deciding.run_state AS deciding_state, run.decided_at,
       later.run_state AS later_state, later.polled_at AS contradicted_at
FROM job_notifications AS run
JOIN judged_polls AS deciding ON deciding.run_id = run.run_id AND deciding.polled_at = run.decided_at
JOIN judged_polls AS later ON later.run_id = run.run_id AND later.status NOT IN ('PENDING', run.status)
QUALIFY row_number() OVER (PARTITION BY run.run_id ORDER BY later.polled_at) = 1
