-- uses: settled_chunks
SELECT * EXCLUDE (doc) FROM settled_chunks
