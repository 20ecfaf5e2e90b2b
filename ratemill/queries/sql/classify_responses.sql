-- uses: judged_calls
SELECT request_id, chunk_start, chunk_end, attempt, verdict, action FROM judged_calls
