-- uses: handle_notifications
SELECT event_id, published_at, job_name, status, route FROM handle_notifications JOIN event_messages USING (event_id)
