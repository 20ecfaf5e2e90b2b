-- uses: coded_prices, usd_rates
SELECT amount_id, amount_date, currency_code, if(currency_code = 'USD', 1, own.rate) AS from_rate, eur.rate AS to_rate,
       amount / nullif(from_rate, 0) AS amount_usd, amount_usd * to_rate AS amount_eur
FROM coded_prices
LEFT JOIN usd_rates AS own ON own.end_date = amount_date AND own.code = currency_code
LEFT JOIN usd_rates AS eur ON eur.end_date = amount_date AND eur.code = 'EUR'
