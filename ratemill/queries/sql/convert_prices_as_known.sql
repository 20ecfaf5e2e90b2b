-- uses: coded_prices, well_formed_quotes
SELECT amount_id, currency_code, if(currency_code = 'USD', amount_date, end_date) AS rate_date,
       if(currency_code = 'USD', 1, quote.rate) AS rate, amount / if(currency_code = 'USD', 1, quote.rate) AS amount_usd
FROM coded_prices
LEFT JOIN (FROM well_formed_quotes WHERE base_currency = 'USD' AND target_currency <> '' AND rate > 0) AS quote
       ON target_currency = currency_code AND received_at <= recorded_at
      AND end_date BETWEEN amount_date - 7 AND amount_date
QUALIFY row_number() OVER (PARTITION BY amount_id
                           ORDER BY end_date DESC, api_timestamp DESC NULLS LAST, quote.rate DESC) = 1
