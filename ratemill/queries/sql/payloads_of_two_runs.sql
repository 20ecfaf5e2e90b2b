-- uses: settled_chunks
-- The zone's files after the first ingest run and after the second. A digit before the path says which.
SELECT run || root || strftime(chunk_start, '/year=%Y/month=%m/timeframe_%Y-%m-%d') || '_to_' || chunk_end || '.json'
           AS source_file,
       doc AS payload, chunk_start
FROM settled_chunks JOIN normalize_requests USING (request_id) JOIN ingest_requests USING (request_id),
     (VALUES (1), (2)) AS runs(run)
WHERE action = 'land' AND (run = 2 OR submitted_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY submitted_at DESC, request_id DESC) = 1
