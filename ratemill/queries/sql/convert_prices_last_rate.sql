-- uses: coded_prices, usd_rates
SELECT amount_id, currency_code, if(currency_code = 'USD', amount_date, end_date) AS rate_date,
       if(currency_code = 'USD', 1, quote.rate) AS rate, amount / if(currency_code = 'USD', 1, quote.rate) AS amount_usd
FROM coded_prices
LEFT JOIN usd_rates AS quote
       ON code = currency_code AND quote.rate > 0 AND end_date BETWEEN amount_date - 7 AND amount_date
QUALIFY row_number() OVER (PARTITION BY amount_id ORDER BY end_date DESC) = 1
