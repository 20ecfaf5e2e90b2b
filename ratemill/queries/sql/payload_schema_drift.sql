-- uses: chosen_payloads
WITH objects AS (
    SELECT payload, CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS landing_month,
           count(*) OVER (PARTITION BY landing_month) AS in_month
    FROM chosen_payloads WHERE json_type(payload) = 'OBJECT'
), fields AS (
    SELECT landing_month, in_month, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(field.type)
                ELSE 'number' END AS json_kind
    FROM objects, json_each(payload) AS field
)
SELECT landing_month, field_name, json_kind, count(*) AS payloads, count(*) / max(in_month) AS month_share,
       landing_month = min(landing_month) OVER (PARTITION BY field_name, json_kind) AS is_new
FROM fields GROUP BY landing_month, field_name, json_kind
