-- uses: settled_chunks
SELECT root || strftime(chunk_start, '/year=%Y/month=%m/timeframe_%Y-%m-%d') || '_to_' || chunk_end || '.json'
           AS file_path,
       request_id, chunk_start, chunk_end, attempts, doc
FROM settled_chunks JOIN normalize_requests USING (request_id) JOIN ingest_requests USING (request_id)
WHERE action = 'land'
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY submitted_at DESC, request_id DESC) = 1
