-- uses: latest_quotes
SELECT end_date - 1 AS start_date, end_date, base_currency,
       max(rate) FILTER (target_currency = 'USD') AS usd_rate, max(rate) FILTER (target_currency = 'EUR') AS eur_rate,
       max(rate) FILTER (target_currency = 'GBP') AS gbp_rate, max(rate) FILTER (target_currency = 'INR') AS inr_rate,
       max(rate) FILTER (target_currency = 'CHF') AS chf_rate, max(rate) FILTER (target_currency = 'JPY') AS jpy_rate
FROM latest_quotes GROUP BY base_currency, end_date
