-- uses: winning_quotes
SELECT end_date - 1 AS start_date, end_date, base_currency,
       max(rate) FILTER (target_currency = 'EUR') AS eur_rate,
       max(rate) FILTER (target_currency = 'GBP') AS gbp_rate,
       max(rate) FILTER (target_currency = 'INR') AS inr_rate,
       TIMESTAMPTZ '2025-07-11 02:00:00+00' AS loaded_at
FROM winning_quotes GROUP BY base_currency, end_date
