-- uses: staging_full_load
WITH candidates AS (
    FROM staging_full_load WHERE end_date >= (SELECT coalesce(max(end_date), DATE '1900-01-01') - 1 FROM staged_rates)
)
SELECT * FROM staged_rates ANTI JOIN candidates USING (base_currency, end_date)
UNION ALL BY NAME
SELECT * FROM candidates
