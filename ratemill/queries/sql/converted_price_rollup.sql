-- uses: convert_prices
SELECT ['month_currency', 'month', 'currency', 'total'][grouping(price_month, currency_code) + 1] AS total_level,
       price_month, currency_code, count(*) AS prices, count(*) - count(amount_eur) AS unconverted,
       sum(amount_eur) AS total_eur, avg(amount_eur) AS mean_eur
FROM (SELECT *, CAST(date_trunc('month', amount_date) AS DATE) AS price_month FROM convert_prices)
GROUP BY CUBE (price_month, currency_code)
