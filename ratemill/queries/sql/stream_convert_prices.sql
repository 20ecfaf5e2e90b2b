-- uses: convert_prices
SELECT amount_id, price.currency_code, amount_eur,
       CASE WHEN amount_eur IS NOT NULL THEN 'converted'
            WHEN amount IS NULL OR price.amount_date IS NULL OR coalesce(price.currency_code, '') = '' THEN 'incomplete'
            ELSE 'no_rate' END AS outcome
FROM coded_prices AS price JOIN convert_prices USING (amount_id)
