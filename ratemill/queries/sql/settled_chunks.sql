-- uses: month_chunks, judged_calls
SELECT request_id, chunk_start, chunk_end, attempt AS attempts, http_status, doc,
       coalesce(answer.verdict, 'transport_error') AS verdict, coalesce(answer.action, 'fail') AS action
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM month_chunks)
LEFT JOIN judged_calls AS answer USING (request_id, chunk_start, chunk_end, attempt)
WHERE answer.action <> 'fail' OR attempt = 3
QUALIFY row_number() OVER (PARTITION BY request_id, chunk_start ORDER BY attempt) = 1
