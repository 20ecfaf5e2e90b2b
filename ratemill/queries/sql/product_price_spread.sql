-- uses: convert_prices
WITH offers AS (
    SELECT product_id, CAST(date_trunc('month', amount_date) AS DATE) AS price_month, currency_code,
           median(amount_eur) AS price
    FROM convert_prices JOIN product_prices USING (amount_id, amount_date)
    WHERE product_id IS NOT NULL AND amount_eur > 0 GROUP BY ALL
)
SELECT product_id, price_month, count(*) AS currency_count,
       first(currency_code ORDER BY price, currency_code) AS cheapest_currency, min(price) AS lowest_eur,
       first(currency_code ORDER BY price DESC, currency_code) AS dearest_currency, max(price) AS highest_eur,
       max(price) / min(price) AS spread_ratio
FROM offers GROUP BY ALL HAVING count(*) >= 2
