-- uses: settled_chunks
WITH counted AS (
    SELECT request_id, reject_reason, count(action) AS chunk_count, count(*) FILTER (action = 'land') AS landed,
           count(*) FILTER (action = 'skip') AS skipped, count(*) FILTER (action = 'fail') AS failed,
           CAST(coalesce(sum(attempts), 0) AS BIGINT) AS calls
    FROM normalize_requests LEFT JOIN settled_chunks USING (request_id) GROUP BY ALL
)
SELECT request_id,
       CASE WHEN reject_reason IS NOT NULL THEN 'rejected' WHEN failed > 0 THEN 'fetch_failed'
            WHEN landed = 0 THEN 'nothing_landed' ELSE 'succeeded' END AS outcome,
       chunk_count, landed, skipped, failed, calls
FROM counted
