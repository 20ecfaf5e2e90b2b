SELECT request.request_id, count(received_at) AS answer_count, min(received_at) AS first_answer_at,
       count(received_at) = 0 AS overdue
FROM ingest_requests AS request
LEFT JOIN (SELECT DISTINCT * FROM provider_responses WHERE http_status IS NOT NULL) AS answer
       ON answer.request_id = request.request_id AND received_at BETWEEN submitted_at AND submitted_at + INTERVAL 1 HOUR
GROUP BY request.request_id
