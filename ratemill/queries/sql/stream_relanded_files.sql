-- uses: payloads_of_two_runs as chosen_payloads, flatten_quotes
WITH winners AS (
    SELECT *, source_file[1] AS run FROM flatten_quotes
    QUALIFY run = max(run) OVER (PARTITION BY base_currency, end_date)
        AND row_number() OVER (PARTITION BY run, base_currency, end_date, target_currency
                               ORDER BY api_timestamp DESC NULLS LAST, source_file DESC, rate DESC) = 1
)
SELECT end_date - 1 AS start_date, end_date, base_currency,
       max(rate) FILTER (target_currency = 'EUR') AS eur_rate,
       max(rate) FILTER (target_currency = 'GBP') AS gbp_rate,
       max(rate) FILTER (target_currency = 'INR') AS inr_rate,
       TIMESTAMPTZ '2025-07-11 02:00:00+00' AS loaded_at
FROM winners GROUP BY base_currency, end_date
