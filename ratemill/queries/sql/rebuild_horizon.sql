-- uses: flatten_quotes
WITH backing AS (
    SELECT base_currency, end_date, target_currency, CAST(max(landed_at) AT TIME ZONE 'UTC' AS DATE) + 365 AS expiry
    FROM flatten_quotes JOIN raw_payloads USING (source_file) GROUP BY base_currency, end_date, ROLLUP (target_currency)
), needed AS (
    SELECT DISTINCT base_currency, end_date,
           unnest([if(eur_rate IS NULL, NULL, 'EUR'), if(gbp_rate IS NULL, NULL, 'GBP'),
                   if(inr_rate IS NULL, NULL, 'INR')]) AS target_currency
    FROM staged_rates
), days AS (
    SELECT needed.base_currency, needed.end_date, if(count(expiry) = count(*), min(expiry), NULL) AS expiry
    FROM needed LEFT JOIN backing ON needed.base_currency = backing.base_currency AND needed.end_date = backing.end_date
        AND needed.target_currency IS NOT DISTINCT FROM backing.target_currency
    GROUP BY needed.base_currency, needed.end_date
)
SELECT base_currency, CAST(date_trunc('month', end_date) AS DATE) AS rate_month, count(*) AS stored_days,
       count(*) - count(expiry) AS unbacked_days, min(expiry) AS first_expiry, max(expiry) AS last_expiry
FROM days GROUP BY ALL
