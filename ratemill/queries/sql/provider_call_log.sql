-- uses: settled_chunks
SELECT request_id, chunk_no, attempt, CAST(chunk_start AS VARCHAR) AS start_date,
       CAST(chunk_end AS VARCHAR) AS end_date, currencies, answer.http_status,
       coalesce(answer.verdict, 'transport_error') AS verdict
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM month_chunks)
JOIN settled_chunks USING (request_id, chunk_start, chunk_end)
LEFT JOIN judged_calls AS answer USING (request_id, chunk_start, chunk_end, attempt)
WHERE attempt <= attempts
