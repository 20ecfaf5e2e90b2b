-- uses: job_notifications
WITH runs AS (
    SELECT *, lead(decided_at) OVER history AS next_decided_at,
           row_number() OVER history - row_number() OVER (PARTITION BY job_name, status ORDER BY decided_at, run_id)
               AS streak
    FROM job_notifications WHERE status <> 'PENDING'
    WINDOW history AS (PARTITION BY job_name ORDER BY decided_at, run_id)
)
SELECT first(run_id ORDER BY decided_at, run_id) AS first_run_id, job_name, count(*) AS failures,
       min(decided_at) AS first_failed_at, max(decided_at) AS last_failed_at,
       last(next_decided_at ORDER BY decided_at, run_id) AS recovered_at
FROM runs WHERE status = 'FAILED' GROUP BY job_name, streak HAVING count(*) >= 2
