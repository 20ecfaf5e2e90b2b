-- uses: landed_files
WITH failures AS (
    SELECT root || strftime(chunk_start, '/year=%Y/month=%m/timeframe_%Y-%m-%d') || '_to_' || chunk_end || '.json'
               AS file_path,
           root, chunk_start, chunk_end, normalized.currencies, verdict,
           count(*) OVER (PARTITION BY file_path) AS failed_requests
    FROM settled_chunks JOIN normalize_requests AS normalized USING (request_id) JOIN ingest_requests USING (request_id)
    WHERE action = 'fail'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY submitted_at DESC, request_id DESC) = 1
)
SELECT * FROM failures ANTI JOIN landed_files USING (file_path)
