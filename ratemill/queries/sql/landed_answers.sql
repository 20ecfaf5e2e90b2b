-- uses: settled_chunks
SELECT *, request_id || '/' || chunk_start AS source_file, doc AS payload
FROM settled_chunks JOIN month_chunks USING (request_id, chunk_start, chunk_end) WHERE action = 'land'
