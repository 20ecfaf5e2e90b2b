WITH parsed AS (
    SELECT DISTINCT event_id, published_at, CASE WHEN json_valid(event_json) THEN event_json END AS event
    FROM job_events
), opened AS (
    SELECT *, CASE WHEN json_type(event, '$.Records[0].Sns.Message') = 'VARCHAR'
                   THEN event ->> '$.Records[0].Sns.Message' ELSE '{}' END AS text
    FROM parsed
)
SELECT event_id, published_at,
       CASE WHEN event IS NULL THEN 'unreadable'
            WHEN (event ->> '$.Records[0].EventSource') = 'aws:sns' THEN 'enveloped' ELSE 'direct' END AS delivery,
       CASE WHEN delivery <> 'enveloped' THEN event WHEN json_valid(text) THEN text
            ELSE CAST(json_object('raw_message', text) AS VARCHAR) END AS message
FROM opened
