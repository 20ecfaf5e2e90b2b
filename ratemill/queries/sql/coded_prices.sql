SELECT * EXCLUDE (amount), upper(trim(currency, ' ')) AS currency_code, if(isfinite(amount), amount, NULL) AS amount
FROM product_prices
