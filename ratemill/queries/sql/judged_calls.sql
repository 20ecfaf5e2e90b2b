WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM provider_responses
), flagged AS (
    SELECT *, [name FOR name IN ['error', 'rates', 'quotes']
               IF CAST(json_extract(doc, '$.' || name) AS VARCHAR)
                  NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')] AS truthy
    FROM parsed
)
SELECT * EXCLUDE (truthy),
       CASE WHEN http_status IS NULL THEN 'transport_error'
            WHEN doc IS NULL THEN 'non_json'
            WHEN CAST(json_extract(doc, '$.success') AS VARCHAR) = 'false' THEN 'api_failure'
            WHEN list_contains(truthy, 'error') THEN 'api_error'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN len(truthy) = 0 THEN 'no_rates'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN 'land' WHEN verdict IN ('not_object', 'no_rates') THEN 'skip'
            ELSE 'fail' END AS action
FROM flagged
