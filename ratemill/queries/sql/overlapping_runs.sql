-- uses: run_spans
SELECT a.run_id, first_job_name AS job_name, a.first_polled_at, a.last_polled_at, count(*) AS overlap_count
FROM run_spans AS a JOIN run_spans AS b USING (first_job_name)
WHERE a.run_id <> b.run_id AND a.first_polled_at <= b.last_polled_at AND b.first_polled_at <= a.last_polled_at
GROUP BY ALL
