-- uses: currency_trend
SELECT end_date, base_currency, unnest(['EUR', 'GBP']) AS target_currency, unnest([eur_rate, gbp_rate]) AS rate
FROM currency_trend WHERE end_date BETWEEN DATE '2025-05-01' AND DATE '2025-06-30'
