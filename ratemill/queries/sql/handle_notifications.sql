-- uses: event_messages
SELECT event_id, 'fx-rates' AS project, 'dev' AS environment,
       CASE WHEN json_exists(message, '$.GlueJob') THEN message ->> '$.GlueJob'
            WHEN json_exists(message, '$.glue_job_name') THEN message ->> '$.glue_job_name' ELSE 'N/A' END AS job_name,
       CASE WHEN json_exists(message, '$.Status') THEN message ->> '$.Status'
            WHEN json_exists(message, '$.status') THEN message ->> '$.status' ELSE 'UNKNOWN' END AS status,
       if(json_exists(message, '$.StartTime'), message ->> '$.StartTime', message ->> '$.start_time') AS start_time,
       if(json_exists(message, '$.EndTime'), message ->> '$.EndTime', message ->> '$.end_time') AS end_time,
       'Lambda executed successfully' AS result_text,
       CASE upper(status) WHEN 'SUCCEEDED' THEN 'downstream' WHEN 'FAILED' THEN 'alert' ELSE 'none' END AS route
FROM event_messages
