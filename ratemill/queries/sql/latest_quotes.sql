-- uses: well_formed_quotes
SELECT * EXCLUDE (received_at), count(*) OVER revisions AS revision_count
FROM well_formed_quotes
WINDOW revisions AS (PARTITION BY base_currency, end_date, target_currency)
QUALIFY row_number() OVER (revisions ORDER BY api_timestamp DESC NULLS LAST, rate DESC) = 1
