-- uses: convert_prices
WITH totals AS (
    SELECT currency_code, CAST(date_trunc('month', amount_date) AS DATE) AS price_month, count(*) AS prices,
           sum(amount) AS local_total, sum(amount_usd) AS actual_usd
    FROM convert_prices JOIN product_prices USING (amount_id, amount_date)
    WHERE amount > 0 AND from_rate > 0 AND amount_usd IS NOT NULL GROUP BY ALL
), rated AS (
    SELECT *, if(currency_code = 'USD', 1,
                 (SELECT avg(rate) FROM usd_rates WHERE code = currency_code AND rate > 0
                     AND date_trunc('month', end_date) = price_month - INTERVAL 1 MONTH)) AS prior_rate
    FROM totals
)
SELECT *, local_total / prior_rate AS constant_usd, actual_usd / constant_usd AS rate_effect FROM rated
